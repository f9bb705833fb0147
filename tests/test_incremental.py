"""Bronze, silver and gold tables that are brought up to date: equal to a full build, however the rows
arrive, and unchanged where nothing changed."""

import os

import pytest
from pyspark.sql import functions as F

from telemart.functions.keys import fingerprint
from telemart.operators import metrics, silver
from telemart.plans import jobs, ledger_store, silver_store
from telemart.sources import sinks
from telemart.sources.feeds import FEEDS
from telemart.sources.tables import Raw


class Part(Raw):
    """The raw tables with some rows only: those whose hash falls below a share."""

    def __init__(self, spark, root, percent):
        super().__init__(spark, root)
        self.percent = percent

    def table(self, name):
        rows = super().table(name)
        return rows.where(F.pmod(F.crc32(fingerprint(rows).cast("binary")), F.lit(100)) < self.percent)


def hashes(df):
    return sorted(r[0] for r in df.select(fingerprint(df)).collect())


def load(spark, raw, out):
    ledger = ledger_store.LedgerStore(spark, f"{out}/ledger")
    for spec in FEEDS.values():
        status = jobs.ingest_feed(spark, raw.table(spec.name), spec, f"{out}/bronze", ledger,
                                  "2026-12-31", cursor="1900-01-01")
        assert status["status"] == "SUCCESS"
    bronze = {n: sinks.read_evolving(spark, f"{out}/bronze/{n}") for n in FEEDS}
    return silver_store.SilverStore(spark, f"{out}/silver", bronze, ledger)


def test_silver_after_two_loads_equals_a_full_build(spark, data_dir, tmp_path):
    root, out = os.path.join(data_dir, "sf0.001"), str(tmp_path)
    for percent in (60, 100):  # rows come in any order, most keys in parts
        store = load(spark, Part(spark, root, percent), out)
        store.update_all("2026-12-31")
    raw = Raw(spark, root)
    views = {n: raw.table(n) for n in FEEDS}
    views["query_history"] = views["query_history"].withColumn(
        "query_parameters", F.to_json("query_parameters"))
    for table in silver_store.TABLES:
        got, want = store.read(table.name), table.frame(views).drop(silver_store.KEY_GROUP)
        if table is silver_store.USAGE:  # merged: the first delivery keeps its other columns
            got, want = got.select("record_id"), want.select("record_id")
        columns = sorted(set(got.columns) - {silver_store.PROCESSED_AT})
        assert hashes(got.select(columns)) == hashes(want.select(columns)), table.name
    again = silver_store.SilverStore(spark, f"{out}/silver", store.bronze, store.ledger)
    rows = store.ledger.read().count()
    again.update_all("2026-12-31")
    assert not any(again.touched_days.values()) and store.ledger.read().count() == rows


def test_usage_merge_finds_records_that_change_their_day(spark, tmp_path):
    columns = "record_id string, quantity int, other string, usage_date date"
    path = str(tmp_path / "t")

    def rows(*values):
        return spark.createDataFrame(values, "id string, q int, o string, d string").selectExpr(
            "id record_id", "q quantity", "o other", "cast(d as date) usage_date")

    sinks.overwrite(rows(("a", 1, "x", "2026-01-01"), ("b", 2, "x", "2026-01-01"),
                         ("c", 3, "x", "2026-01-02")), path, ["usage_date"])
    batch = rows(("a", 9, "y", "2026-01-05"), ("d", 4, "y", "2026-01-05"))
    silver.upsert_table(spark, path, batch, ["record_id"], ["quantity"], "usage_date")
    read = lambda: sorted((r.record_id, r.quantity, r.other, r.usage_date.day) for r in
                          sinks.read_known(spark, path, spark.createDataFrame([], columns).schema)
                          .collect())
    assert read() == [("a", 9, "x", 1), ("b", 2, "x", 1), ("c", 3, "x", 2), ("d", 4, "y", 5)]
    moved = rows(("c", 5, "z", "2026-01-05"))
    silver.upsert_table(spark, path, moved, ["record_id"], ["quantity", "other", "usage_date"],
                        "usage_date")
    assert read() == [("a", 9, "x", 1), ("b", 2, "x", 1), ("c", 5, "z", 5), ("d", 4, "y", 5)]


def test_late_rows_load_once_and_cursors_never_move_back(spark, tmp_path):
    spec, out = FEEDS["jobs"], str(tmp_path)

    def rows(*days):
        return spark.createDataFrame([(f"j{d}", "w", f"2026-01-{d:02}") for d in days],
                                     "job_id string, workspace_id string, t string").selectExpr(
            "job_id", "workspace_id", "cast(t as timestamp) change_time")

    ledger = ledger_store.LedgerStore(spark, f"{out}/ledger")

    def ingest(source, days):
        got = jobs.ingest_feed(spark, source, spec, f"{out}/bronze", ledger, "2026-02-01",
                               lookback_days=days)
        cursor = ledger.cursor(spec.source_name, spec.target_name, spec.cursor_col)
        return got["rows_loaded"], got["late_rows"], cursor.day

    assert ingest(rows(1, 10), 0) == (2, 0, 10)
    assert ingest(rows(1, 5, 9, 10), 0) == (0, 0, 10)   # late rows are not looked for
    assert ingest(rows(1, 5, 9, 10), 2) == (1, 1, 10)   # only a late row: the cursor stays
    assert ingest(rows(5, 9, 10, 12), 2) == (1, 0, 12)
    assert ingest(rows(5, 9, 10, 12), 2) == (0, 0, 12)
    failed = jobs.ingest_feed(spark, rows(13), spec, f"{out}/bronze", ledger, "2026-02-01",
                              lookback_days=8)
    assert failed["status"] == "FAILED"                 # more than the greatest look-back


def test_metrics_of_untouched_runs_stay(spark, data_dir, tmp_path):
    root, out = os.path.join(data_dir, "sf0.001"), str(tmp_path)
    store = load(spark, Raw(spark, root), out)
    store.update_all("2026-12-31")
    store.update_run_metrics()
    rounded = [F.round(c, 6).alias(c) if kind == "double" else F.col(c)  # means add up in any order
               for c, kind in metrics.METRICS.items()]
    runs = store.read("silver_workflow_runs")
    day = runs.agg(F.max("start_date")).first()[0]
    before = hashes(runs.select("run_id", *rounded))
    older = hashes(runs.where(F.col("start_date") < F.lit(day)))
    silver_store.recompute_metrics(store, runs.where(F.col("start_date") == F.lit(day)))
    runs = store.read("silver_workflow_runs")
    assert hashes(runs.select("run_id", *rounded)) == before
    assert hashes(runs.where(F.col("start_date") < F.lit(day))) == older
