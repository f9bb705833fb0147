"""Each query against its reference SQL in DuckDB over the same sample tables (sf0.01)."""

import os

import pytest

from tests.compare import assert_same, duck
from telemart.plans import access, compute, ledger, quality, statements, usage, workflows

CASES = {
    "silver_list_prices": (usage.silver_list_prices, usage.SILVER_LIST_PRICES_SQL),
    "price_usage": (usage.price_usage, usage.PRICE_USAGE_SQL),
    "cost_trends": (usage.cost_trends, usage.COST_TRENDS_ALERT_SQL),
    "top_cost_jobs": (usage.top_cost_jobs, usage.TOP_COST_JOBS_SQL),
    "dim_sku": (usage.dim_sku, usage.DIM_SKU_SQL),
    "bridge_workflow_compute": (usage.bridge_workflow_compute, usage.BRIDGE_WORKFLOW_COMPUTE_SQL),
    "quarantine_bad_rows": (usage.quarantine_bad_rows, usage.QUARANTINE_BAD_ROWS_SQL),
    "silver_workflow_runs": (workflows.silver_workflow_runs, workflows.SILVER_WORKFLOW_RUNS_SQL),
    "silver_task_runs": (workflows.silver_task_runs, workflows.SILVER_TASK_RUNS_SQL),
    "fct_workflow_runs": (workflows.fct_workflow_runs, workflows.FCT_WORKFLOW_RUNS_SQL),
    "run_error_classification": (workflows.run_error_classification,
                                 workflows.RUN_ERROR_CLASSIFICATION_SQL),
    "task_run_metrics": (workflows.task_run_metrics, workflows.TASK_RUN_METRICS_SQL),
    "run_duration_stats": (workflows.run_duration_stats, workflows.RUN_DURATION_STATS_SQL),
    "run_concurrency": (workflows.run_concurrency, workflows.RUN_CONCURRENCY_SQL),
    "load_statistics": (ledger.load_statistics, ledger.LOAD_STATISTICS_SQL),
    "latest_cursors": (ledger.latest_cursors, ledger.LATEST_CURSORS_SQL),
    "load_status": (ledger.load_status, ledger.LOAD_STATUS_SQL),
    "cursor_health": (ledger.cursor_health, ledger.CURSOR_HEALTH_SQL),
    "cursor_health_summary": (ledger.cursor_health_summary, ledger.CURSOR_HEALTH_SUMMARY_SQL),
    "prune_cursors": (ledger.prune_cursors, ledger.PRUNE_CURSORS_SQL),
    "recent_loads": (ledger.recent_loads, ledger.RECENT_LOADS_SQL),
    "load_health": (ledger.load_health, ledger.LOAD_HEALTH_SQL),
    "row_counts": (quality.row_counts, quality.ROW_COUNTS_SQL),
    "duplicate_keys": (quality.duplicate_keys, quality.DUPLICATE_KEYS_SQL),
    "freshness": (quality.freshness, quality.FRESHNESS_SQL),
    "check_rules": (quality.check_rules, quality.CHECK_RULES_SQL),
    "silver_query_history": (statements.silver_query_history,
                             statements.SILVER_QUERY_HISTORY_SQL),
    "fct_query_performance": (statements.fct_query_performance,
                              statements.FCT_QUERY_PERFORMANCE_SQL),
    "run_io_totals": (workflows.run_io_totals, statements.RUN_IO_TOTALS_SQL),
    "query_performance_report": (statements.query_performance_report,
                                 statements.QUERY_PERFORMANCE_REPORT_SQL),
    "silver_audit_log": (access.silver_audit_log, access.SILVER_AUDIT_LOG_SQL),
    "user_activity": (access.user_activity, access.USER_ACTIVITY_SQL),
    "dim_user": (access.dim_user, access.DIM_USER_SQL),
    "silver_node_usage": (compute.silver_node_usage, compute.SILVER_NODE_USAGE_SQL),
    "fct_node_usage_hourly": (compute.fct_node_usage_hourly, compute.FCT_NODE_USAGE_HOURLY_SQL),
}

# Queries whose rules decide every row of the odd sample (no ties left open by the rules).
ODD_DETERMINED = [n for n in CASES if n not in {
    "top_cost_jobs", "bridge_workflow_compute", "silver_query_history", "fct_query_performance",
    "run_io_totals", "query_performance_report"}]


@pytest.fixture(scope="module")
def sf001(data_dir):
    root = os.path.join(data_dir, "sf0.01")
    return root, duck(root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    root, con = sf001
    fn, sql = CASES[name]
    assert_same(fn(spark, root), con, sql)


@pytest.mark.parametrize("name", sorted(ODD_DETERMINED))
def test_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    root = os.path.join(data_dir, "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd sample next to the scales")
    fn, sql = CASES[name]
    assert_same(fn(spark, root), duck(root), sql)
