"""End-to-end jobs and streams: bronze loads with the ledger, the daily run, and streams that
must equal their batch forms."""

import os

from pyspark.sql import functions as F

from telemart.functions.keys import fingerprint
from telemart.operators import gold, silver
from telemart.plans import jobs, ledger_store, streams, usage, workflows
from telemart.sources import sinks
from telemart.sources.tables import Raw, read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_bronze_load_then_rerun_appends_nothing(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "run")
    first = {r["feed"]: r for r in jobs.bronze_load_all(spark, root, out).collect()}
    assert all(r["status"] == "SUCCESS" for r in first.values())
    usage_rows = read_table(spark, root, "billing_usage")
    distinct = usage_rows.select(fingerprint(usage_rows).alias("h")).distinct().count()
    assert first["billing_usage"]["rows_loaded"] == distinct
    second = {r["feed"]: r for r in jobs.bronze_load_all(spark, root, out).collect()}
    assert all(r["rows_loaded"] == 0 for r in second.values())
    ledger = ledger_store.LedgerStore(spark, f"{out}/ledger").read()
    ours = ledger.where(F.col("target_table_name") == "bronze.billing_usage").collect()
    assert len(ours) == 1 and ours[0]["watermark_value"] == first["billing_usage"]["cursor_value"]


def test_daily_run_counts_match_queries_and_rerun_is_stable(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "daily")
    report = {r["target"]: r for r in jobs.daily_full_run(spark, root, out).collect()}
    assert all(r["status"] == "SUCCESS" for r in report.values()), report
    assert report["silver_workflow_runs"]["rows"] == workflows.silver_workflow_runs(spark, root).count()
    assert report["silver_billing_usage"]["rows"] == usage.silver_billing_usage(spark, root).count()
    assert report["fct_billing_usage"]["rows"] == usage.fct_billing_usage(spark, root).count()
    again = {r["target"]: r for r in jobs.daily_full_run(spark, root, out).collect()}
    assert {k: v["rows"] for k, v in again.items()} == {k: v["rows"] for k, v in report.items()}


def test_usage_stream_equals_distinct_rows_and_restart_adds_nothing(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "stream")
    first = streams.usage_stream_ingest(spark, root, out)
    raw = read_table(spark, root, "billing_usage")
    assert first.count() == raw.select(fingerprint(raw).alias("h")).distinct().count()
    again = streams.usage_stream_ingest(spark, root, out)  # restart from the checkpoint
    assert again.count() == first.count()


def test_node_stream_equals_batch_hourly(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    got = streams.node_usage_stream_hourly(spark, root, str(tmp_path / "nodes"))
    want = gold.fct_node_usage_hourly(silver.silver_node_usage(Raw(spark, root).node_timeline))
    cols = got.columns
    assert _rows(got.select(*cols)) == _rows(want.select(*cols))


def test_failed_access_stream_equals_batch(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    got = streams.failed_access_stream(spark, root, str(tmp_path / "alerts"))
    audit = Raw(spark, root).audit_log.dropDuplicates(["event_id"])
    ident = F.coalesce("user_identity.user_id", "user_identity.email",
                       "user_identity.service_principal_name")
    want = (audit.where(F.col("response.status_code").isin(401, 403) & ident.isNotNull())
            .groupBy("workspace_id", ident.alias("identity"),
                     F.window("event_time", "10 minutes").alias("w"))
            .agg(F.count(F.lit(1)).alias("failed_count"))
            .where("failed_count >= 3")
            .select("workspace_id", "identity", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "failed_count"))
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_compaction_keeps_rows(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    path = str(tmp_path / "nodes")
    src = read_table(spark, root, "node_timeline").select(
        "cluster_id", "workspace_id", "instance_id", "start_time", "cpu_user_percent")
    src.repartition(16).write.parquet(path)
    out = sinks.compact_table(spark, path, ["workspace_id", "start_day"],
                              ["cluster_id", "instance_id", "start_time"],
                              derived={"start_day": F.to_date("start_time")})
    assert _rows(out.select(*src.columns)) == _rows(src)
