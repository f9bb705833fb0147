"""SQL statement jobs: silver history, query fact, as-of compute enrichment, performance reports,
workspace filtering and masking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemart.operators import gold, history, quality, reports, table_access
from telemart.operators.silver import SILVER_QUERY_COLUMNS
from telemart.plans import common
from telemart.sources.tables import Raw


def silver_query_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per statement, its latest snapshot winning."""
    return common.silver_queries(Raw(spark, root)).select(*SILVER_QUERY_COLUMNS)


def fct_query_performance(spark: SparkSession, root: str) -> DataFrame:
    """Query fact with keys, read rates and cache ratio."""
    return gold.fct_query_performance(common.silver_queries(Raw(spark, root)))


def enrich_queries_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each statement with the name and tags its compute had when it started."""
    raw = Raw(spark, root)
    q = common.silver_queries(raw).select("workspace_id", "statement_id", "compute_type",
                                          "compute_id", "start_time")
    out = history.as_of_join(q, common.compute_history(raw),
                             [("workspace_id", "workspace_id"), ("compute_type", "compute_type"),
                              ("compute_id", "compute_id")], "start_time", ["name", "tags"],
                             prefix="_c_")
    return out.select("workspace_id", "statement_id", "compute_type", "compute_id",
                      F.col("_c_name").alias("compute_name"),
                      F.col("_c_tags").alias("compute_tags"))


def query_performance_report(spark: SparkSession, root: str) -> DataFrame:
    """Per compute and day: counts, exact median and p95 duration, spill, cache, slow flag."""
    return reports.query_performance_report(common.silver_queries(Raw(spark, root)))


def approx_query_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and p95 duration per compute and day."""
    return reports.approx_query_latency_percentiles(common.silver_queries(Raw(spark, root)))


def filter_by_workspace(spark: SparkSession, root: str, user: str,
                        access: DataFrame) -> DataFrame:
    """Statement history restricted to the workspaces ``user`` may see according to ``access``
    (``user``, ``workspace_id`` pairs)."""
    q = common.silver_queries(Raw(spark, root))
    return quality.filter_by_workspace(q, access, user).select(
        "workspace_id", "statement_id", "execution_status", "executed_by", "start_time")


def mask_sensitive_queries(spark: SparkSession, root: str) -> DataFrame:
    """Statement history with e-mail local parts and SQL literals masked."""
    q = common.silver_queries(Raw(spark, root))
    return q.select("workspace_id", "statement_id",
                    quality.mask_email(F.col("executed_by")).alias("executed_by_masked"),
                    quality.mask_sql_literals(F.col("statement_text"))
                    .alias("statement_text_masked"))


def query_shape_report(spark: SparkSession, root: str) -> DataFrame:
    """Time and data that each shape of SQL statement consumes."""
    return reports.query_shape_report(common.silver_queries(Raw(spark, root)),
                                      quality.mask_sql_literals(F.col("statement_text")))


def data_access_report(spark: SparkSession, root: str) -> DataFrame:
    """Who read or wrote which table and when, from the text of finished statements."""
    return table_access.data_access_report(
        common.statements_with(Raw(spark, root), "executed_by", "statement_text"))


def table_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Per table, every table that is built from it, directly or through others."""
    return table_access.table_lineage(common.statements_with(Raw(spark, root), "statement_text"))


# Reference SQL (DuckDB, raw tables as views) for the statement queries.

SILVER_QUERY_HISTORY_SQL = """
SELECT workspace_id, statement_id, execution_status, compute."type" AS compute_type,
       CASE WHEN compute."type" = 'CLUSTER' THEN compute.cluster_id ELSE compute.warehouse_id END AS compute_id,
       executed_by, executed_by_user_id, statement_text, total_duration_ms, execution_duration_ms,
       read_rows, read_bytes, start_time, end_time, update_time, CAST(start_time AS DATE) AS start_date
FROM (SELECT *, row_number() OVER (PARTITION BY workspace_id, statement_id
        ORDER BY update_time DESC, (execution_status <> 'RUNNING') DESC, total_duration_ms DESC NULLS LAST,
                 end_time DESC NULLS LAST, execution_status DESC) AS rn
      FROM query_history) WHERE rn = 1
"""

_SILVER_QUERY_FULL_SQL = """
SELECT *, compute."type" AS compute_type,
       CASE WHEN compute."type" = 'CLUSTER' THEN compute.cluster_id ELSE compute.warehouse_id END AS compute_id,
       CAST(start_time AS DATE) AS start_date
FROM (SELECT *, row_number() OVER (PARTITION BY workspace_id, statement_id
        ORDER BY update_time DESC, (execution_status <> 'RUNNING') DESC, total_duration_ms DESC NULLS LAST,
                 end_time DESC NULLS LAST, execution_status DESC) AS rn
      FROM query_history) WHERE rn = 1
"""

FCT_QUERY_PERFORMANCE_SQL = """
SELECT sha256(workspace_id || '|' || statement_id) AS query_sk, workspace_id, statement_id,
       sha256(workspace_id || '|' || compute_type || '|' || compute_id) AS compute_sk,
       sha256(coalesce(executed_by_user_id, executed_by)) AS user_sk,
       sha256(workspace_id || '|JOB|' || coalesce(query_source.job_info.job_id, 'unknown')) AS workflow_sk,
       execution_status, total_duration_ms,
       CASE WHEN total_duration_ms > 0 AND read_bytes IS NOT NULL
            THEN read_bytes / (total_duration_ms / 1000.0) END AS bytes_per_sec,
       CASE WHEN total_duration_ms > 0 AND read_rows IS NOT NULL
            THEN read_rows / (total_duration_ms / 1000.0) END AS rows_per_sec,
       read_io_cache_percent / 100.0 AS cache_hit_ratio
FROM (""" + _SILVER_QUERY_FULL_SQL + """)
"""

RUN_IO_TOTALS_SQL = """
SELECT workspace_id, query_source.job_info.job_run_id AS run_id, count(*) AS statement_count,
       CAST(sum(read_rows) AS BIGINT) AS read_rows, CAST(sum(read_bytes) AS BIGINT) AS read_bytes,
       CAST(sum(read_files) AS BIGINT) AS read_files, CAST(sum(read_partitions) AS BIGINT) AS read_partitions,
       CAST(sum(written_rows) AS BIGINT) AS written_rows, CAST(sum(written_bytes) AS BIGINT) AS written_bytes,
       CAST(sum(shuffle_read_bytes) AS BIGINT) AS shuffle_read_bytes,
       CAST(sum(spilled_local_bytes) AS BIGINT) AS spilled_local_bytes,
       CAST(sum(execution_duration_ms) AS BIGINT) AS execution_duration_ms,
       CAST(sum(waiting_for_compute_duration_ms) AS BIGINT) AS waiting_for_compute_duration_ms,
       CAST(sum(waiting_at_capacity_duration_ms) AS BIGINT) AS waiting_at_capacity_duration_ms,
       avg(read_io_cache_percent) / 100.0 AS cache_ratio
FROM (""" + _SILVER_QUERY_FULL_SQL + """)
WHERE query_source.job_info.job_run_id IS NOT NULL GROUP BY 1, 2
"""

QUERY_PERFORMANCE_REPORT_SQL = """
WITH q AS (""" + _SILVER_QUERY_FULL_SQL + """),
ranked AS (SELECT compute_type, compute_id, start_date, total_duration_ms,
                  row_number() OVER (PARTITION BY compute_type, compute_id, start_date
                                     ORDER BY total_duration_ms) AS rk,
                  count(*) OVER (PARTITION BY compute_type, compute_id, start_date) AS n
           FROM q WHERE total_duration_ms IS NOT NULL),
pct AS (SELECT compute_type, compute_id, start_date,
               min(total_duration_ms) FILTER (WHERE rk >= ceil(n * 50 / 100.0)) AS median_ms,
               min(total_duration_ms) FILTER (WHERE rk >= ceil(n * 95 / 100.0)) AS p95_ms
        FROM ranked GROUP BY 1, 2, 3)
SELECT b.compute_type, b.compute_id, b.start_date, b.statement_count, b.failed_count,
       CAST(p.median_ms AS BIGINT) AS median_ms, CAST(p.p95_ms AS BIGINT) AS p95_ms,
       b.spill_bytes, b.cache_ratio, coalesce(p.p95_ms > 60000, false) AS is_slow
FROM (SELECT compute_type, compute_id, start_date, count(*) AS statement_count,
             count(*) FILTER (WHERE execution_status = 'FAILED') AS failed_count,
             CAST(sum(spilled_local_bytes) AS BIGINT) AS spill_bytes,
             avg(read_io_cache_percent) / 100.0 AS cache_ratio
      FROM q GROUP BY 1, 2, 3) b
LEFT JOIN pct p ON b.compute_type IS NOT DISTINCT FROM p.compute_type
  AND b.compute_id IS NOT DISTINCT FROM p.compute_id AND b.start_date = p.start_date
"""
