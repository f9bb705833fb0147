"""The load ledger: one row per load attempt of a (source, target, cursor column).

Cursors ("watermarks" in ledger column names) are batch positions, unrelated to streaming
watermarks. The ledger is append-only; a failure appends a FAILED row and leaves the effective
cursor where it was; pruning keeps each key's latest success.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CURSOR_KEY = ["source_table_name", "target_table_name", "watermark_column"]
EPOCH_START = "1900-01-01 00:00:00"
STALE_HOURS = 72
RECENT_DAYS = 7

LEDGER_VIEW = ["source_table_name", "target_table_name", "watermark_column", "watermark_value",
               "last_updated", "processing_status", "error_message", "records_processed",
               "processing_duration_ms"]

LEDGER_COLUMNS = LEDGER_VIEW + ["created_by", "created_at", "updated_by", "updated_at"]


def _ts(value) -> Column:
    return F.lit(value).cast("timestamp")


def _latest_success(ledger: DataFrame) -> DataFrame:
    """Per key: (last_updated, value) of the most recently written SUCCESS row with a value;
    ties, the greater value."""
    ok = ledger.where((F.col("processing_status") == F.lit("SUCCESS"))
                      & F.col("watermark_value").isNotNull())
    return (ok.groupBy(*CURSOR_KEY)
            .agg(F.max(F.struct("last_updated", "watermark_value")).alias("_l"))
            .select(*CURSOR_KEY, F.col("_l.last_updated").alias("_lu"),
                    F.col("_l.watermark_value").alias("_wv")))


def latest_cursors(ledger: DataFrame, default=EPOCH_START) -> DataFrame:
    """Current cursor per key: the value of its most recently written successful load (not the
    greatest value); keys without one get ``default``."""
    keys = ledger.select(*CURSOR_KEY).distinct()
    return (keys.join(_latest_success(ledger), CURSOR_KEY, "left")
            .select(*CURSOR_KEY, F.coalesce("_wv", _ts(default)).alias("watermark_value")))


def cursor_for(ledger: DataFrame, source: str, target: str, column: str):
    """One key's current cursor as a Python value (a single aggregated row), or None."""
    row = (_latest_success(ledger.where((F.col("source_table_name") == source)
                                        & (F.col("target_table_name") == target)
                                        & (F.col("watermark_column") == column)))
           .select("_wv").first())
    return row[0] if row else None


def load_status(ledger: DataFrame, as_of, days: int = RECENT_DAYS) -> DataFrame:
    """Every ledger row of the last ``days`` days up to as_of, newest first."""
    t = _ts(as_of)
    return (ledger.where((F.col("last_updated") >= t - F.expr(f"INTERVAL {days} DAYS"))
                         & (F.col("last_updated") <= t))
            .select(*LEDGER_VIEW).orderBy(F.col("last_updated").desc()))


def _stale(ledger: DataFrame, as_of) -> DataFrame:
    pair = ["source_table_name", "target_table_name"]
    last_ok = (ledger.groupBy(*pair)
               .agg(F.max(F.when(F.col("processing_status") == F.lit("SUCCESS"),
                                 F.col("last_updated"))).alias("last_updated")))
    limit = _ts(as_of) - F.expr(f"INTERVAL {STALE_HOURS} HOURS")
    return last_ok.where(F.col("last_updated").isNull() | (F.col("last_updated") <= limit))


def cursor_health(ledger: DataFrame, as_of) -> DataFrame:
    """Issues: each FAILED load of the last week, and each (source, target) whose latest success
    is at least 72 hours old or missing (STALE)."""
    t = _ts(as_of)
    failed = (ledger.where((F.col("processing_status") == F.lit("FAILED"))
                           & (F.col("last_updated") >= t - F.expr(f"INTERVAL {RECENT_DAYS} DAYS"))
                           & (F.col("last_updated") <= t))
              .select("source_table_name", "target_table_name", F.lit("FAILED").alias("issue"),
                      "last_updated", "error_message"))
    stale = _stale(ledger, as_of).select(
        "source_table_name", "target_table_name", F.lit("STALE").alias("issue"), "last_updated",
        F.lit(None).cast("string").alias("error_message"))
    return failed.unionByName(stale)


def cursor_health_summary(ledger: DataFrame, as_of) -> DataFrame:
    """One row: loads, successes and failures of the last week, and the stale cursor count."""
    t = _ts(as_of)
    recent = (ledger.where((F.col("last_updated") >= t - F.expr(f"INTERVAL {RECENT_DAYS} DAYS"))
                           & (F.col("last_updated") <= t))
              .select("processing_status", F.lit(False).alias("_stale")))
    stale = _stale(ledger, as_of).select(F.lit(None).cast("string").alias("processing_status"),
                                         F.lit(True).alias("_stale"))
    return recent.unionByName(stale).agg(
        F.count_if(~F.col("_stale")).alias("total_loads"),
        F.count_if(~F.col("_stale") & (F.col("processing_status") == F.lit("SUCCESS")))
        .alias("successful"),
        F.count_if(~F.col("_stale") & (F.col("processing_status") == F.lit("FAILED")))
        .alias("failed"),
        F.count_if(F.col("_stale")).alias("stale_cursors"))


def prune_cursors(ledger: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Ledger rows of the last ``days`` days, plus each key's latest successful cursor row when
    older. Repeated rows are kept as often as they occur."""
    t = _ts(as_of)
    latest = _latest_success(ledger)
    j = ledger.join(latest, CURSOR_KEY, "left")
    keep_latest = ((F.col("processing_status") == F.lit("SUCCESS"))
                   & F.col("watermark_value").isNotNull()
                   & (F.col("last_updated") == F.col("_lu"))
                   & (F.col("watermark_value") == F.col("_wv")))
    recent = F.col("last_updated") >= t - F.expr(f"INTERVAL {days} DAYS")
    return j.where(recent | keep_latest).drop("_lu", "_wv")


def last_status(ledger: DataFrame) -> DataFrame:
    """Per key: status of its latest row (ties: FAILED, then IN_PROGRESS, then SUCCESS)."""
    rank = (F.when(F.col("processing_status") == F.lit("FAILED"), 3)
            .when(F.col("processing_status") == F.lit("IN_PROGRESS"), 2)
            .when(F.col("processing_status") == F.lit("SUCCESS"), 1).otherwise(0))
    return (ledger.groupBy(*CURSOR_KEY)
            .agg(F.max(F.struct(F.col("last_updated"), rank.alias("_r"),
                                F.col("processing_status"))).alias("_s"))
            .select(*CURSOR_KEY, F.col("_s.processing_status").alias("last_status")))


def cursor_report(ledger: DataFrame, as_of) -> DataFrame:
    """Per key: latest cursor (NULL without a success), last status and staleness."""
    latest = _latest_success(ledger)
    last_ok = (ledger.where(F.col("processing_status") == F.lit("SUCCESS"))
               .groupBy(*CURSOR_KEY).agg(F.max("last_updated").alias("_ok")))
    limit = _ts(as_of) - F.expr(f"INTERVAL {STALE_HOURS} HOURS")
    return (last_status(ledger)
            .join(latest, CURSOR_KEY, "left").join(last_ok, CURSOR_KEY, "left")
            .select(*CURSOR_KEY, F.col("_wv").alias("watermark_value"), "last_status",
                    (F.col("_ok").isNull() | (F.col("_ok") <= limit)).alias("is_stale")))


def seed_rows(feeds: DataFrame, as_of) -> DataFrame:
    """A starting cursor row per distinct (source, target, column): 1900-01-01, SUCCESS."""
    return (feeds.select(*CURSOR_KEY).distinct()
            .select(*CURSOR_KEY, _ts(EPOCH_START).alias("watermark_value"),
                    F.lit("SUCCESS").alias("processing_status"),
                    _ts(as_of).alias("last_updated"),
                    F.lit(0).cast("bigint").alias("records_processed"),
                    F.lit("system").alias("created_by")))


def unseeded(seeds: DataFrame, ledger: DataFrame) -> DataFrame:
    """Seed rows whose key has no seed row in the ledger yet (seeding twice adds nothing)."""
    seeded = ledger.where((F.col("created_by") == F.lit("system"))
                          & (F.col("watermark_value") == _ts(EPOCH_START))
                          & (F.col("processing_status") == F.lit("SUCCESS")))
    return seeds.join(seeded.select(*CURSOR_KEY), CURSOR_KEY, "left_anti")


def ledger_row(source: str, target: str, column: str, value: Column, status: str, records: Column,
               duration_ms: Column, error: Column, as_of, user: str = "telemart") -> list[Column]:
    """Columns of one ledger row, in ledger order, for appending."""
    t = _ts(as_of)
    return [F.lit(source).alias("source_table_name"), F.lit(target).alias("target_table_name"),
            F.lit(column).alias("watermark_column"), value.cast("timestamp").alias("watermark_value"),
            t.alias("last_updated"), F.lit(status).alias("processing_status"),
            error.cast("string").alias("error_message"),
            records.cast("bigint").alias("records_processed"),
            duration_ms.cast("bigint").alias("processing_duration_ms"),
            F.lit(user).alias("created_by"), t.alias("created_at"),
            F.lit(user).alias("updated_by"), t.alias("updated_at")]


def load_statistics(ledger: DataFrame) -> DataFrame:
    """Per (source, target): successful loads, total rows loaded, mean duration."""
    ok = ledger.where(F.col("processing_status") == F.lit("SUCCESS"))
    return ok.groupBy("source_table_name", "target_table_name").agg(
        F.count(F.lit(1)).alias("success_count"),
        F.coalesce(F.sum("records_processed"), F.lit(0)).cast("bigint").alias("total_records"),
        F.avg("processing_duration_ms").alias("avg_duration_ms"))


def recent_loads(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The k newest successful loads (a top-k, not a full sort) and their mean duration."""
    order = [F.col("last_updated").desc(), F.col("target_table_name").asc(),
             F.col("source_table_name").asc(), F.col("watermark_value").desc(),
             F.col("records_processed").desc()]
    top = (ledger.where(F.col("processing_status") == F.lit("SUCCESS"))
           .orderBy(*order).limit(k)
           .select("source_table_name", "target_table_name", "watermark_value", "last_updated",
                   "records_processed", "processing_duration_ms"))
    # ``top`` holds at most k rows, so a window over all of them is one small partition.
    return top.withColumn("avg_duration_ms",
                          F.avg("processing_duration_ms").over(Window.partitionBy())) \
        .orderBy(*order)


def load_health(ledger: DataFrame, max_error_pct: float = 5.0, max_ms: int = 1_800_000) -> DataFrame:
    """Per target and UTC day: loads, failures, error rate and mean duration, flagged above the
    error or duration threshold."""
    agg = ledger.groupBy("target_table_name", F.to_date("last_updated").alias("load_date")).agg(
        F.count(F.lit(1)).alias("loads"),
        F.count_if(F.col("processing_status") == F.lit("FAILED")).alias("failed"),
        F.avg("processing_duration_ms").alias("avg_duration_ms"))
    rate = F.lit(100.0) * F.col("failed") / F.col("loads")
    return agg.select("target_table_name", "load_date", "loads", "failed",
                      rate.alias("error_rate"), "avg_duration_ms",
                      ((rate > max_error_pct)
                       | F.coalesce(F.col("avg_duration_ms") > max_ms, F.lit(False)))
                      .alias("flagged"))
