"""Queries that keep their result as a table: what is stored, and what a second run changes."""

import pytest
from pyspark.sql import functions as F

from telemart.plans import bronze, common, compute, ledger, usage, workflows
from telemart.sources import sinks
from telemart.sources.feeds import FEEDS, select_new
from telemart.sources.tables import Raw


def digest(df):
    """Number of rows and a sum over them that does not depend on their order."""
    text = F.to_json(F.struct(*df.columns))
    return tuple(df.agg(F.count("*"), F.sum(F.xxhash64(text).cast("decimal(38,0)"))).first())


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


@pytest.mark.parametrize("feed", ["clusters", "list_prices", "billing_usage"])
def test_load_appends_once_and_moves_the_cursor(spark, odd, tmp_path, feed):
    raw, spec = Raw(spark, odd).table(feed), FEEDS[feed]
    loaded = bronze.load_feed(spark, odd, feed, out_root=str(tmp_path))
    assert digest(loaded) == digest(select_new(raw, spec, None, common.PERIOD_END))
    cursor = sinks.read_evolving(spark, f"{tmp_path}/ledger").select("watermark_value").collect()
    assert [r[0] for r in cursor] == [raw.agg(F.max(spec.cursor_col)).first()[0]]
    assert bronze.load_feed(spark, odd, feed, out_root=str(tmp_path)).count() == 0


def test_failed_load_is_recorded_and_raised(spark, tmp_path):
    broken = spark.range(1).select(F.raise_error(F.lit("made up")).cast("timestamp").alias(
        "change_time"), F.lit("c").alias("cluster_id"), F.lit("w").alias("workspace_id"))
    with pytest.raises(RuntimeError, match="clusters"):
        bronze.load_source(spark, broken, FEEDS["clusters"], out_root=str(tmp_path))
    rows = sinks.read_evolving(spark, f"{tmp_path}/ledger").collect()
    assert [(r.processing_status, r.watermark_value) for r in rows] == [("FAILED", None)]


@pytest.mark.parametrize("query, table", [
    (compute.compute_history_build, "compute_history"),
    (workflows.workflow_history_build, "workflow_history"),
    (workflows.silver_workflow_runs, "workflow_runs"),
    (usage.silver_billing_usage, "billing_usage"),
    (usage.quarantine_bad_rows, "billing_usage_quarantine"),
    (ledger.prune_cursors, "ledger"),
])
def test_second_run_leaves_the_stored_table_equal(spark, data_dir, tmp_path, query, table):
    root = f"{data_dir}/sf0.001"
    first = digest(query(spark, root, out_root=str(tmp_path)))
    assert first[0] > 0
    assert digest(query(spark, root, out_root=str(tmp_path))) == first
    assert sinks.read_evolving(spark, f"{tmp_path}/{table}").count() == first[0]


def test_quarantine_and_clean_table_hold_every_row_once(spark, odd, tmp_path):
    bad = usage.quarantine_bad_rows(spark, odd, out_root=str(tmp_path)).count()
    clean = spark.read.parquet(f"{tmp_path}/billing_usage").count()
    assert bad + clean == Raw(spark, odd).billing_usage.count()


def test_metrics_become_columns_of_the_stored_runs(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    found = workflows.run_metrics(spark, root, out_root=str(tmp_path))
    runs = sinks.read_evolving(spark, f"{tmp_path}/workflow_runs")
    assert {"duration_ms", "cost_per_hour", "sla_met"} <= set(runs.columns)
    assert found.count() == runs.count() == common.silver_runs(Raw(spark, root)).count()
