"""Loads with unreadable feeds, streams over several files in any order, long literals, and exact
distinct counts of small groups."""

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from telemart.operators import quality, reports
from telemart.plans import jobs, ledger_store
from telemart.streaming import jobs as streams

AUDIT = ("event_id string, workspace_id string, event_time timestamp, user_identity "
         "struct<user_id: string, email: string, service_principal_name: string>, "
         "response struct<status_code: int>")


def test_unreadable_feed_fails_and_the_others_load(spark, data_dir, tmp_path):
    root = str(tmp_path / "raw")
    os.makedirs(root)
    for name in ("load_ledger", "warehouses", "jobs"):
        shutil.copy(f"{data_dir}/sf0.001/{name}.parquet", f"{root}/{name}.parquet")
    with open(f"{root}/clusters.parquet", "w") as broken:  # corrupt on purpose
        broken.write("no parquet")
    out = str(tmp_path / "out")
    status = {r["feed"]: r for r in jobs.bronze_load_all(spark, root, out).collect()}
    assert status["clusters"]["status"] == "FAILED"
    assert status["jobs"]["status"] == "SUCCESS" and status["jobs"]["rows_loaded"] > 0
    assert status["audit_log"]["status"] == "SUCCESS"  # not delivered, so nothing to load
    ledger = ledger_store.LedgerStore(spark, f"{out}/ledger").read().where(
        "target_table_name = 'bronze.clusters'").collect()
    assert [(r["processing_status"], r["watermark_value"]) for r in ledger] == [("FAILED", None)]


def _events(spark, path, events):
    """Made-up failed requests of one user: (event id, day, minute)."""
    rows = [(e, "w1", dt.datetime(2026, 10, day, 8, minute), ("u1", None, None), (403,))
            for e, day, minute in events]
    spark.createDataFrame(rows, AUDIT).coalesce(1).write.mode("append").parquet(path)


def test_failed_access_counts_events_in_any_order(spark, tmp_path):
    feed = str(tmp_path / "raw" / "audit_log.parquet")
    run = lambda: streams.failed_access_stream(
        spark, str(tmp_path / "raw"), str(tmp_path / "alerts"), str(tmp_path / "state"),
        max_files=1).select("identity", F.hour("window_start"), F.dayofmonth("window_start"),
                            "failed_count").collect()
    _events(spark, feed, [("e9", 20, 1), ("e8", 20, 2)])  # the newest day comes first
    _events(spark, feed, [("e1", 3, 1), ("e2", 3, 2), ("e2", 3, 2)])
    assert run() == []
    _events(spark, feed, [("e3", 3, 9), ("e1", 3, 1), ("e4", 3, 10)])
    assert run() == [("u1", 8, 3, 3)]
    assert run() == [("u1", 8, 3, 3)]  # a restart adds nothing


def test_long_literals_are_masked(spark):
    text = F.concat(F.lit("select '"), F.repeat(F.lit("ab"), 100_000), F.lit("', 'it''s', 5"))
    assert spark.range(1).select(quality.mask_sql_literals(text)).first()[0] == "select '?', '?', ?"


def test_distinct_users_are_exact_in_small_groups(spark):
    audit = spark.range(300 * 99).select(
        (F.col("id") % 300).cast("string").alias("workspace_id"),
        F.lit(dt.date(2026, 10, 1)).alias("event_date"),
        F.concat(F.lit("user"), "id").alias("user_id"), F.lit(None).cast("string").alias("email"),
        F.lit(None).cast("string").alias("service_principal_name"))
    counts = reports.approx_distinct_users(audit).select("approx_users").distinct().collect()
    assert [r[0] for r in counts] == [99]
