"""Load ledger reports and upkeep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemart.operators import cursors
from telemart.plans.common import PERIOD_END
from telemart.plans.ledger_store import LedgerStore
from telemart.session import new_run_dir
from telemart.sources.tables import Raw, read_table


def latest_cursors(spark: SparkSession, root: str) -> DataFrame:
    """Current cursor per source, target and cursor column."""
    return cursors.latest_cursors(Raw(spark, root).load_ledger)


def load_status(spark: SparkSession, root: str, as_of=PERIOD_END) -> DataFrame:
    """Ledger rows of the last seven days, newest first."""
    return cursors.load_status(Raw(spark, root).load_ledger, as_of)


def cursor_health(spark: SparkSession, root: str, as_of=PERIOD_END) -> DataFrame:
    """Failed loads of the last week and stale cursors."""
    return cursors.cursor_health(Raw(spark, root).load_ledger, as_of)


def cursor_health_summary(spark: SparkSession, root: str, as_of=PERIOD_END) -> DataFrame:
    """One-row ledger health summary."""
    return cursors.cursor_health_summary(Raw(spark, root).load_ledger, as_of)


def prune_cursors(spark: SparkSession, root: str, as_of=PERIOD_END, days: int = 30,
                  out_root: str | None = None) -> DataFrame:
    """Prunes the stored ledger (a copy of the raw one at first) and returns what is left."""
    store = LedgerStore(spark, f"{out_root or new_run_dir(spark, 'pruned')}/ledger").initialize_from(
        Raw(spark, root).load_ledger)
    store.replace(cursors.prune_cursors(store.read(), as_of, days))
    return store.read().select(*cursors.LEDGER_VIEW)


def load_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per source and target successful loads, rows and mean duration."""
    return cursors.load_statistics(Raw(spark, root).load_ledger)


def recent_loads(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most recent successful loads."""
    return cursors.recent_loads(Raw(spark, root).load_ledger, k)


def load_health(spark: SparkSession, root: str) -> DataFrame:
    """Per target and day error rate and mean duration with flags."""
    return cursors.load_health(Raw(spark, root).load_ledger)


def seed_cursors(spark: SparkSession, root: str, as_of=PERIOD_END,
                 out_root: str | None = None) -> DataFrame:
    """Seed a starting cursor for every (source, target, column) of the ledger into a stored
    ledger, appending only keys not yet seeded; returns the seed rows now stored."""
    from telemart.plans.ledger_store import LedgerStore
    from pyspark.sql import functions as F
    feeds = read_table(spark, root, "load_ledger")
    store = LedgerStore(spark, f"{out_root or new_run_dir(spark, 'ledger')}/ledger")
    seeds = cursors.seed_rows(feeds, as_of)
    for _ in range(2):  # seeding is idempotent: a second pass appends nothing
        new = cursors.unseeded(seeds, store.read())
        store.append(new.select(
            *cursors.CURSOR_KEY, "watermark_value", F.col("last_updated"), "processing_status",
            F.lit(None).cast("string").alias("error_message"), "records_processed",
            F.lit(None).cast("bigint").alias("processing_duration_ms"), "created_by",
            F.col("last_updated").alias("created_at"),
            F.col("created_by").alias("updated_by"), F.col("last_updated").alias("updated_at")))
    stored = store.read().join(seeds.select(*cursors.CURSOR_KEY), cursors.CURSOR_KEY, "left_semi")
    return stored.select(*cursors.CURSOR_KEY, "watermark_value", "processing_status",
                         "last_updated", "records_processed", "created_by")


# Reference SQL (DuckDB, the raw ledger as a view) for the ledger reports; as_of 2026-12-31 UTC.

LOAD_STATISTICS_SQL = """
SELECT source_table_name, target_table_name, count(*) AS success_count,
       CAST(coalesce(sum(records_processed), 0) AS BIGINT) AS total_records,
       avg(processing_duration_ms) AS avg_duration_ms
FROM load_ledger WHERE processing_status = 'SUCCESS' GROUP BY 1, 2
"""

LATEST_CURSORS_SQL = """
WITH k AS (SELECT DISTINCT source_table_name, target_table_name, watermark_column FROM load_ledger),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_table_name, target_table_name,
          watermark_column ORDER BY last_updated DESC, watermark_value DESC) AS rn
      FROM load_ledger WHERE processing_status = 'SUCCESS' AND watermark_value IS NOT NULL) WHERE rn = 1)
SELECT k.*, coalesce(l.watermark_value, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS watermark_value
FROM k LEFT JOIN l USING (source_table_name, target_table_name, watermark_column)
"""

LOAD_STATUS_SQL = """
SELECT source_table_name, target_table_name, watermark_column, watermark_value, last_updated,
       processing_status, error_message, records_processed, processing_duration_ms
FROM load_ledger
WHERE last_updated >= TIMESTAMPTZ '2026-12-24 00:00:00+00' AND last_updated <= TIMESTAMPTZ '2026-12-31 00:00:00+00'
"""

CURSOR_HEALTH_SQL = """
SELECT source_table_name, target_table_name, 'FAILED' AS issue, last_updated, error_message
FROM load_ledger WHERE processing_status = 'FAILED'
  AND last_updated >= TIMESTAMPTZ '2026-12-24 00:00:00+00' AND last_updated <= TIMESTAMPTZ '2026-12-31 00:00:00+00'
UNION ALL
SELECT source_table_name, target_table_name, 'STALE', last_ok, CAST(NULL AS VARCHAR) FROM (
  SELECT source_table_name, target_table_name,
         max(CASE WHEN processing_status = 'SUCCESS' THEN last_updated END) AS last_ok
  FROM load_ledger GROUP BY 1, 2)
WHERE last_ok IS NULL OR last_ok <= TIMESTAMPTZ '2026-12-28 00:00:00+00'
"""

CURSOR_HEALTH_SUMMARY_SQL = """
SELECT
  (SELECT count(*) FROM load_ledger WHERE last_updated BETWEEN TIMESTAMPTZ '2026-12-24 00:00:00+00'
     AND TIMESTAMPTZ '2026-12-31 00:00:00+00') AS total_loads,
  (SELECT count(*) FROM load_ledger WHERE processing_status = 'SUCCESS' AND last_updated BETWEEN
     TIMESTAMPTZ '2026-12-24 00:00:00+00' AND TIMESTAMPTZ '2026-12-31 00:00:00+00') AS successful,
  (SELECT count(*) FROM load_ledger WHERE processing_status = 'FAILED' AND last_updated BETWEEN
     TIMESTAMPTZ '2026-12-24 00:00:00+00' AND TIMESTAMPTZ '2026-12-31 00:00:00+00') AS failed,
  (SELECT count(*) FROM (SELECT source_table_name, target_table_name,
       max(CASE WHEN processing_status = 'SUCCESS' THEN last_updated END) AS last_ok
     FROM load_ledger GROUP BY 1, 2)
   WHERE last_ok IS NULL OR last_ok <= TIMESTAMPTZ '2026-12-28 00:00:00+00') AS stale_cursors
"""

PRUNE_CURSORS_SQL = """
WITH l AS (SELECT * FROM (SELECT source_table_name, target_table_name, watermark_column,
              last_updated AS lu, watermark_value AS wv, row_number() OVER (PARTITION BY source_table_name,
              target_table_name, watermark_column ORDER BY last_updated DESC, watermark_value DESC) AS rn
           FROM load_ledger WHERE processing_status = 'SUCCESS' AND watermark_value IS NOT NULL) WHERE rn = 1)
SELECT g.source_table_name, g.target_table_name, g.watermark_column, g.watermark_value, g.last_updated,
       g.processing_status, g.error_message, g.records_processed, g.processing_duration_ms
FROM load_ledger g LEFT JOIN l USING (source_table_name, target_table_name, watermark_column)
WHERE g.last_updated >= TIMESTAMPTZ '2026-12-01 00:00:00+00'
   OR (g.processing_status = 'SUCCESS' AND g.last_updated = l.lu AND g.watermark_value = l.wv)
"""

RECENT_LOADS_SQL = """
WITH t AS (SELECT source_table_name, target_table_name, watermark_value, last_updated,
                  records_processed, processing_duration_ms
           FROM load_ledger WHERE processing_status = 'SUCCESS'
           ORDER BY last_updated DESC, target_table_name, source_table_name, watermark_value DESC,
                    records_processed DESC LIMIT 10)
SELECT *, (SELECT avg(processing_duration_ms) FROM t) AS avg_duration_ms FROM t
"""

LOAD_HEALTH_SQL = """
SELECT target_table_name, load_date, loads, failed, 100.0 * failed / loads AS error_rate,
       avg_duration_ms,
       (100.0 * failed / loads > 5) OR coalesce(avg_duration_ms > 1800000, false) AS flagged
FROM (SELECT target_table_name, CAST(last_updated AS DATE) AS load_date, count(*) AS loads,
             count(*) FILTER (WHERE processing_status = 'FAILED') AS failed,
             avg(processing_duration_ms) AS avg_duration_ms
      FROM load_ledger GROUP BY 1, 2)
"""
