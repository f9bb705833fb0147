"""End-to-end jobs: bronze loads with a cursor ledger, the daily run through silver, metrics and
gold, nightly cursor upkeep, layer resets, retention and compaction.

Jobs write under an output root (a shared folder on a cluster); when none is given they take a
fresh folder under the session's checkpoint folder. Status rows are small job reports built on the
driver; all table data stays distributed.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemart.functions.keys import fingerprint
from telemart.operators import cursors, gold
from telemart.plans import gold_store, silver_store
from telemart.plans.common import PERIOD_END, in_parallel
from telemart.plans.ledger_store import LedgerStore
from telemart.session import ensure_utc, new_run_dir
from telemart.sources import sinks
from telemart.sources.feeds import (FEEDS, LOADED_AT, OPTIONAL_FEEDS, FeedSpec, load_start,
                                    not_loaded, select_new, source_view)
from telemart.sources.tables import Raw, read_table

log = logging.getLogger(__name__)

#: Queries that define a bronze table under another name than its feed's.
INGEST_NAMES = {"job_run_timeline": "ingest_job_runs", "job_task_run_timeline": "ingest_task_runs"}

def ingest_feed(spark: SparkSession, source: DataFrame, spec: FeedSpec, bronze_root: str,
                ledger: LedgerStore, as_of, cursor=None, lookback_days: int = 0) -> dict:
    """Load one feed into its bronze table past its cursor and record the load in the ledger.

    The cursor defaults to the ledger's latest cursor for (source, bronze target). With a look-back,
    rows up to so many days behind it are read again, so late ones are not lost. Rows whose hash is
    already in the bronze partitions from there on are skipped, so a load that failed after writing
    can be replayed. Counts and the greatest cursor value are observed on the write itself (one
    pass); the cursor never moves back. An empty batch appends no ledger row; an error appends a
    FAILED row and leaves the cursor where it was.
    """
    path = f"{bronze_root}/{spec.name}"
    started = time.time()
    try:
        if cursor is None:
            cursor = ledger.cursor(spec.source_name, spec.target_name, spec.cursor_col or LOADED_AT)
        known = F.lit(cursor if cursor is not None else cursors.EPOCH_START).cast("timestamp")
        rows = select_new(source, spec, cursor, as_of, lookback_days)
        if sinks.table_exists(spark, path):
            stored = sinks.read_evolving(spark, path)
            rows = not_loaded(rows, stored if spec.cursor_col is None else stored.where(
                F.col("load_date") >= F.to_date(load_start(cursor, lookback_days))))
        at = F.col(spec.cursor_col) if spec.cursor_col else F.col("ingestion_timestamp")
        obs = Observation(f"load_{spec.name}_{time.time_ns()}")
        moment = dt.datetime.now(dt.timezone.utc)
        observed = sinks.by_partition(
            rows.withColumn(LOADED_AT, F.lit(moment)), spec.partition_cols, "record_hash").observe(
            obs, F.count(F.lit(1)).alias("n"), F.count_if(at <= known).alias("late"),
            F.max(at).alias("hi"), F.greatest(F.max(at), known).alias("cursor"))
        sinks.append(observed, path, spec.partition_cols, arranged=True)
        stats = obs.get
        n = int(stats.get("n") or 0)
        if n > 0:
            ms = int((time.time() - started) * 1000)
            ledger.append(spark.range(1).select(*cursors.ledger_row(
                spec.source_name, spec.target_name, spec.cursor_col or LOADED_AT,
                F.lit(stats["cursor"]), "SUCCESS", F.lit(n), F.lit(ms), F.lit(None), as_of)))
        return {"feed": spec.name, "status": "SUCCESS", "rows_loaded": n,
                "cursor_value": stats.get("hi") if n else None, "late_rows": stats.get("late") or 0,
                LOADED_AT: moment}
    except Exception as exc:
        return _failed(spark, spec, ledger, as_of, exc, started)


def _failed(spark: SparkSession, spec: FeedSpec, ledger: LedgerStore, as_of, exc: Exception,
            started: float) -> dict:
    """Records a failed load; the cursor stays where it was."""
    log.error("loading %s failed", spec.name, exc_info=exc)
    ledger.append(spark.range(1).select(*cursors.ledger_row(
        spec.source_name, spec.target_name, spec.cursor_col or LOADED_AT, F.lit(None), "FAILED",
        F.lit(0), F.lit(int((time.time() - started) * 1000)), F.lit(str(exc)), as_of)))
    return _status(spec.name, "FAILED")


def _status(feed: str, status: str) -> dict:
    return {"feed": feed, "status": status, "rows_loaded": 0, "cursor_value": None, "late_rows": 0,
            LOADED_AT: None}


FEED_STATUS_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("rows_loaded", T.LongType()), T.StructField("cursor_value", T.TimestampType()),
    T.StructField("late_rows", T.LongType()), T.StructField(LOADED_AT, T.TimestampType()),
])


def run_bronze(spark: SparkSession, raw: Raw, bronze_root: str, ledger: LedgerStore, as_of,
               lookback_days: int = 0, feeds: dict[str, FeedSpec] = FEEDS) -> DataFrame:
    """Load every feed; one failing feed does not stop the others. One status row per feed.

    Feeds are loaded a few at a time, since most of them are far smaller than the cluster. A feed that
    has not been delivered counts as empty; one that can't be read has failed.
    """
    def load(spec: FeedSpec) -> dict:
        started = time.time()
        try:
            source = raw.table(spec.name)
        except Exception as exc:
            return _status(spec.name, "SUCCESS") if "PATH_NOT_FOUND" in str(exc) else _failed(
                spark, spec, ledger, as_of, exc, started)
        return ingest_feed(spark, source, spec, bronze_root, ledger, as_of,
                           lookback_days=lookback_days)

    return spark.createDataFrame(in_parallel(load, feeds.values()), FEED_STATUS_SCHEMA)


#: Optional feeds that are delivered as tables of their own.
DELIVERED_OPTIONAL = {name: spec for name, spec in OPTIONAL_FEEDS.items() if name != "job_tasks"}


def missing_rows(raw: Raw, bronze_root: str, feeds: dict[str, FeedSpec] = FEEDS) -> dict[str, int]:
    """How many distinct rows each feed has now that its bronze table lacks."""
    def count(spec: FeedSpec) -> tuple[str, int]:
        source = raw.table(spec.name)
        rows = source.select(fingerprint(source).alias("record_hash")).distinct()
        stored = sinks.read_evolving(source.sparkSession, f"{bronze_root}/{spec.name}")
        return spec.name, not_loaded(rows, stored).count()

    return dict(in_parallel(count, feeds.values()))


def scheduled_load(spark: SparkSession, raw: Raw, out_root: str, as_of,
                   lookback_days: int = 2) -> DataFrame:
    """The regular load of all feeds into the tables and ledger under ``out_root``, with a look-back
    for late rows. One status row per feed; a failing feed leaves its cursor and the other feeds
    alone. Optional feeds are loaded where they exist; the ledger tells how that went."""
    ensure_utc(spark)
    ledger = LedgerStore(spark, f"{out_root}/ledger")
    run_bronze(spark, raw, f"{out_root}/bronze", ledger, as_of, lookback_days, DELIVERED_OPTIONAL)
    return run_bronze(spark, raw, f"{out_root}/bronze", ledger, as_of, lookback_days)


def bronze_load_all(spark: SparkSession, root: str, out_root: str | None = None,
                    as_of=PERIOD_END) -> DataFrame:
    """Load every raw feed under ``root`` into bronze tables under ``out_root``.

    Cursors come from the raw load ledger (copied into the output root's ledger). The stage has
    failed when any status row is FAILED.
    """
    ensure_utc(spark)
    out_root = out_root or new_run_dir(spark, "bronze")
    ledger = LedgerStore(spark, f"{out_root}/ledger").initialize_from(
        read_table(spark, root, "load_ledger"))
    raw, bronze_root = Raw(spark, root), f"{out_root}/bronze"
    run_bronze(spark, raw, bronze_root, ledger, as_of, feeds=DELIVERED_OPTIONAL)
    return run_bronze(spark, raw, bronze_root, ledger, as_of).drop("late_rows", LOADED_AT)


STAGES = {
    "SILVER": [table.name for table in silver_store.TABLES],
    "METRICS": ["run_metrics"],
    "GOLD": ["dim_compute", "dim_workflow", "dim_user", "dim_sku", *gold_store.FACTS],
}
TARGET_SCHEMA = T.StructType([T.StructField("stage", T.StringType()),
                              T.StructField("target", T.StringType()),
                              T.StructField("status", T.StringType()),
                              T.StructField("rows", T.LongType())])


def daily_full_run(spark: SparkSession, root: str, out_root: str | None = None,
                   as_of=PERIOD_END) -> DataFrame:
    """The daily run: bronze, then silver, then run metrics, then gold; the first failed stage
    stops the later ones (SKIPPED). Returns one row per target with its row count after the run.

    Tables under ``out_root`` are brought up to date, not rebuilt: bronze takes rows it lacks, silver
    the keys that these touch, metrics and gold facts the days that silver then changed. Running twice
    with the same as_of changes nothing.
    """
    ensure_utc(spark)
    out_root = out_root or new_run_dir(spark, "daily")
    ledger = LedgerStore(spark, f"{out_root}/ledger").initialize_from(
        read_table(spark, root, "load_ledger"))
    return run_layers(spark, Raw(spark, root), out_root, ledger, as_of)


def resume_daily_run(spark: SparkSession, raw: Raw, out_root: str, as_of=PERIOD_END) -> DataFrame:
    """Finishes the last daily run under ``out_root``: loads the feeds that had failed from their unmoved
    cursors and builds what had failed or been skipped. Targets that succeeded are left alone, so resuming
    a whole run changes nothing."""
    ensure_utc(spark)
    done = {r["target"]: r["rows"] for r in _last_run(spark, out_root) if r["status"] == "SUCCESS"}
    return run_layers(spark, raw, out_root, LedgerStore(spark, f"{out_root}/ledger"), as_of, done)


def bronze_target(feed: str) -> str:
    return INGEST_NAMES.get(feed, f"ingest_{feed}")


RUN_SCHEMA = T.StructType([T.StructField("run", T.LongType()), *TARGET_SCHEMA])


def _last_run(spark: SparkSession, out_root: str) -> list:
    """What became of each target in the last run; no rows before the first one."""
    path = f"{out_root}/run_status"
    if not sinks.table_exists(spark, path):
        return []
    stored = sinks.read_known(spark, path, RUN_SCHEMA)
    return stored.join(stored.agg(F.max("run").alias("run")), "run").collect()


def _note_run(spark: SparkSession, out_root: str, report: list[tuple]) -> None:
    rows = spark.createDataFrame([(time.time_ns(), *r) for r in report], RUN_SCHEMA)
    sinks.append(rows.coalesce(1), f"{out_root}/run_status")


def run_layers(spark: SparkSession, raw: Raw, out_root: str, ledger: LedgerStore, as_of,
               done: dict[str, int] | None = None) -> DataFrame:
    """The stages of :func:`daily_full_run` over any raw tables.

    Targets in ``done``, with their row counts, are left alone. The status of every target is stored, as
    SKIPPED while the run goes on. If the run before did not end well, metrics and facts of all days are
    checked, since silver may have taken up changes that never reached them.
    """
    done = done or {}
    bronze_root, gold_root = f"{out_root}/bronze", f"{out_root}/gold"
    behind = any(r["status"] != "SUCCESS" for r in _last_run(spark, out_root))
    targets = [("BRONZE", bronze_target(name)) for name in FEEDS] + [
        (stage, name) for stage, names in STAGES.items() for name in names]
    if all(name in done for _, name in targets):
        return spark.createDataFrame([(stage, name, "SUCCESS", done[name]) for stage, name in targets],
                                     TARGET_SCHEMA)
    _note_run(spark, out_root, [(stage, name, "SUCCESS" if name in done else "SKIPPED", done.get(name))
                                for stage, name in targets])
    to_load = {name: spec for name, spec in FEEDS.items() if bronze_target(name) not in done}
    loaded = {r["feed"]: r["status"] for r in run_bronze(
        spark, raw, bronze_root, ledger, as_of, 2, to_load).collect()}
    if not done:
        run_bronze(spark, raw, bronze_root, ledger, as_of, 2, DELIVERED_OPTIONAL)
    bronze = {name: sinks.read_evolving(spark, f"{bronze_root}/{name}") for name in FEEDS
              if sinks.table_exists(spark, f"{bronze_root}/{name}")}
    counts = dict(in_parallel(lambda name: (name, bronze[name].count()), bronze))
    report = [("BRONZE", bronze_target(name), loaded.get(name, "SUCCESS"), counts.get(name, 0))
              for name in FEEDS]
    ok = all(status == "SUCCESS" for status in loaded.values())
    stages = _layer_stages(spark, bronze, out_root, gold_root, ledger, as_of, behind) if ok else {}
    for stage, names in STAGES.items():
        rows, status = {}, "SKIPPED"
        if all(name in done for name in names):
            rows, status = done, "SUCCESS"
        elif ok:
            try:
                rows, status = stages[stage](), "SUCCESS"
            except Exception:
                log.exception("stage %s failed", stage)
                ok, status = False, "FAILED"
        report += [(stage, name, status, rows.get(name)) for name in names]
    _note_run(spark, out_root, report)
    return spark.createDataFrame(report, TARGET_SCHEMA)


def _layer_stages(spark: SparkSession, bronze: dict[str, DataFrame], out_root: str, gold_root: str,
                  ledger: LedgerStore, as_of, behind: bool) -> dict[str, Callable[[], dict[str, int]]]:
    """What builds each stage after bronze. Each returns the row counts of its tables."""
    silver = silver_store.SilverStore(spark, f"{out_root}/silver", bronze, ledger)
    every_day = dict.fromkeys(STAGES["SILVER"])
    if behind:
        silver.touched_days = every_day

    def build_silver() -> dict[str, int]:
        sizes = silver.update_all(as_of)
        if behind:
            silver.touched_days = every_day
        return sizes

    def dimensions() -> dict[str, DataFrame]:
        views = {n: source_view(bronze[n], FEEDS[n]) for n in ("query_history", "audit_log")}
        return {"dim_compute": gold.dim_compute(silver.read("compute_history_build")),
                "dim_workflow": gold.dim_workflow(silver.read("workflow_history_build")),
                "dim_user": gold.dim_user(views["query_history"], views["audit_log"]),
                "dim_sku": gold.dim_sku(silver.read("silver_billing_usage"))}

    def build_gold() -> dict[str, int]:
        def write(item: tuple[str, DataFrame]) -> tuple[str, int]:
            name, df = item
            return name, sinks.store(df, f"{gold_root}/{name}").count()

        facts = gold_store.refresh_facts(spark, silver.read, gold_root, silver.touched_days)
        sizes = dict(facts.groupBy("fact").agg(F.sum("row_count")).collect())
        return dict(in_parallel(write, dimensions().items())) | {
            name: sizes.get(name, 0) for name in gold_store.FACTS}

    return {"SILVER": build_silver, "METRICS": silver.update_run_metrics, "GOLD": build_gold}


def cursor_maintenance_run(spark: SparkSession, ledger: LedgerStore, as_of=PERIOD_END,
                           keep_days: int = 30) -> DataFrame:
    """Report each key's latest cursor, last status and staleness, then prune the stored ledger
    to the last ``keep_days`` days while keeping each key's latest success."""
    current = ledger.read()
    report = sinks.materialize(cursors.cursor_report(current, as_of))
    ledger.replace(cursors.prune_cursors(current, as_of, keep_days))
    return report


def reset_layer(spark: SparkSession, layer_root: str, ledger: LedgerStore,
                layer: str = "bronze") -> DataFrame:
    """Empty every table of the layer (they stay, with no rows) and drop the ledger rows whose
    target is in that layer, so the next load starts from scratch. Returns the ledger after."""
    for name in FEEDS:
        path = f"{layer_root}/{name}"
        if sinks.table_exists(spark, path):
            sinks.truncate(spark, path, sinks.read_evolving(spark, path).schema)
    kept = ledger.read().where(~F.col("target_table_name").startswith(f"{layer}."))
    ledger.replace(kept)
    return ledger.read()
