"""Shared building steps of the jobs: silver frames, histories and dimensions from raw tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from telemart.operators import enrich, gold, history, silver, staging, tagging
from telemart.sources.tables import Raw

# Default report time of the jobs: the close of the quarter the sample feeds cover (UTC). Scheduled
# runs pass the run's own time.
PERIOD_END = "2026-12-31 00:00:00"


#: Tables that are worked on at once; each is a Spark job of its own.
AT_ONCE = 4


def in_parallel(run: Callable, items: Iterable) -> list:
    """The function's results for all items, a few at a time. Small tables then don't leave the cluster
    idle. An error is raised once all have ended."""
    work = inheritable_thread_target(SparkSession.active())(run)
    with ThreadPoolExecutor(AT_ONCE) as pool:
        return [done.result() for done in [pool.submit(work, item) for item in items]]


def silver_usage(raw: Raw) -> DataFrame:
    return silver.silver_billing_usage(raw.billing_usage)


def silver_prices(raw: Raw) -> DataFrame:
    return silver.silver_list_prices(raw.list_prices)


def priced_usage(raw: Raw) -> DataFrame:
    return enrich.price_usage(silver_usage(raw), silver_prices(raw))


def staged_compute(raw: Raw) -> DataFrame:
    return staging.stage_compute(raw.clusters, raw.warehouses)


def staged_workflows(raw: Raw) -> DataFrame:
    return staging.stage_workflows(raw.jobs, raw.declarative_flows)


def compute_history(raw: Raw) -> DataFrame:
    return history.build_history(staged_compute(raw), history.COMPUTE_HISTORY)


def workflow_history(raw: Raw) -> DataFrame:
    return history.build_history(staged_workflows(raw), history.WORKFLOW_HISTORY)


def dim_compute(raw: Raw) -> DataFrame:
    return gold.dim_compute(compute_history(raw))


def dim_workflow(raw: Raw) -> DataFrame:
    return gold.dim_workflow(workflow_history(raw))


def entities(raw: Raw) -> DataFrame:
    return tagging.entities(dim_compute(raw), dim_workflow(raw))


def attributed_cost(raw: Raw) -> DataFrame:
    return tagging.attribute_cost(priced_usage(raw), dim_compute(raw), dim_workflow(raw))


def silver_runs(raw: Raw) -> DataFrame:
    return silver.silver_workflow_runs(raw.job_run_timeline)


def silver_flow_updates(raw: Raw) -> DataFrame:
    return silver.silver_flow_updates(raw.pipeline_updates)


def silver_tasks(raw: Raw) -> DataFrame:
    return silver.silver_task_runs(raw.job_task_run_timeline)


def silver_queries(raw: Raw) -> DataFrame:
    return silver.silver_query_history(raw.query_history)


def statements_with(raw: Raw, *columns: str) -> DataFrame:
    """Silver statements with their times, status, compute and the given columns; no others are read."""
    return silver.silver_query_history(raw.query_history.select(
        "workspace_id", "statement_id", "update_time", "execution_status", "total_duration_ms",
        "start_time", "end_time", "compute", *columns))


def silver_audit(raw: Raw) -> DataFrame:
    return silver.silver_audit_log(raw.audit_log)


def silver_nodes(raw: Raw) -> DataFrame:
    return silver.silver_node_usage(raw.node_timeline)
