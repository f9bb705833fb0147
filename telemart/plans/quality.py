"""Data quality jobs over the raw tables and the star schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemart.operators import gold, quality
from telemart.plans import common
from telemart.plans.common import PERIOD_END
from telemart.sources.tables import RAW_TABLES, Raw


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each raw table."""
    raw = Raw(spark, root)
    return quality.row_counts({t: raw.table(t) for t in RAW_TABLES})


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL count and percent of every top-level column of every raw table."""
    raw = Raw(spark, root)
    return _union([quality.null_profile(raw.table(t), t) for t in RAW_TABLES])


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Rows repeating a natural key, per checked table."""
    raw = Raw(spark, root)
    return _union([quality.duplicate_keys(raw.table(t), t, keys)
                   for t, keys in quality.NATURAL_KEYS.items()])


def freshness(spark: SparkSession, root: str, as_of=PERIOD_END) -> DataFrame:
    """Latest event time and lag per raw table against its tier."""
    raw = Raw(spark, root)
    return _union([quality.freshness(raw.table(t), t, c, as_of)
                   for t, c in quality.EVENT_TIME_COLUMNS.items()])


def check_rules(spark: SparkSession, root: str) -> DataFrame:
    """Pass rates of the data rules and an overall score."""
    raw = Raw(spark, root)
    rules = [
        ("R1", "billing_usage", raw.billing_usage, F.col("usage_quantity").isNotNull()),
        ("R2", "billing_usage", raw.billing_usage, F.col("usage_quantity") >= 0),
        ("R3", "node_timeline", raw.node_timeline, F.col("cpu_user_percent").between(0, 100)),
        ("R4", "query_history", raw.query_history, F.col("end_time") >= F.col("start_time")),
        ("R5", "job_run_timeline", raw.job_run_timeline,
         F.col("period_end_time") >= F.col("period_start_time")),
    ]
    return quality.check_rules(rules)


def orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Fact foreign keys with no dimension row."""
    raw = Raw(spark, root)
    usage = gold.fct_billing_usage(common.silver_usage(raw))
    queries = gold.fct_query_performance(common.silver_queries(raw))
    dc, dw = common.dim_compute(raw), common.dim_workflow(raw)
    du = gold.dim_user(raw.query_history, raw.audit_log)
    return _union([
        quality.orphan_keys(usage, "compute_sk", dc, "compute_sk", "fct_billing_usage.compute_sk"),
        quality.orphan_keys(usage, "workflow_sk", dw, "workflow_sk", "fct_billing_usage.workflow_sk"),
        quality.orphan_keys(usage, "user_sk", du, "user_sk", "fct_billing_usage.user_sk"),
        quality.orphan_keys(queries, "compute_sk", dc, "compute_sk",
                            "fct_query_performance.compute_sk"),
        quality.orphan_keys(queries, "user_sk", du, "user_sk", "fct_query_performance.user_sk"),
    ])


# Reference SQL (DuckDB, raw tables as views); as_of 2026-12-31 UTC.

ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in RAW_TABLES)

DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{','.join(k)}' AS key_columns, count(*) AS total_rows, "
    f"count(DISTINCT ({', '.join(k)}, 0)) AS distinct_keys, "
    f"count(*) - count(DISTINCT ({', '.join(k)}, 0)) AS duplicate_count FROM {t}"
    for t, k in quality.NATURAL_KEYS.items())

FRESHNESS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, max({c}) AS latest_time, "
    f"(epoch_us(TIMESTAMPTZ '2026-12-31 00:00:00+00') - epoch_us(max({c}))) / 3.6e9 AS lag_hours, "
    f"CAST({quality.FRESHNESS_TIERS.get(t, quality.DEFAULT_TIER_HOURS)} AS INTEGER) AS tier_hours, "
    f"(epoch_us(TIMESTAMPTZ '2026-12-31 00:00:00+00') - epoch_us(max({c}))) / 3.6e9 <= "
    f"{quality.FRESHNESS_TIERS.get(t, quality.DEFAULT_TIER_HOURS)} AS is_fresh FROM {t}"
    for t, c in quality.EVENT_TIME_COLUMNS.items())

CHECK_RULES_SQL = """
WITH r AS (
  SELECT 'R1' AS rule_id, 'billing_usage' AS table_name, count(*) AS total_rows,
         count(*) FILTER (WHERE usage_quantity IS NOT NULL) AS passed FROM billing_usage
  UNION ALL SELECT 'R2', 'billing_usage', count(*), count(*) FILTER (WHERE usage_quantity >= 0) FROM billing_usage
  UNION ALL SELECT 'R3', 'node_timeline', count(*),
         count(*) FILTER (WHERE cpu_user_percent BETWEEN 0 AND 100) FROM node_timeline
  UNION ALL SELECT 'R4', 'query_history', count(*), count(*) FILTER (WHERE end_time >= start_time) FROM query_history
  UNION ALL SELECT 'R5', 'job_run_timeline', count(*),
         count(*) FILTER (WHERE period_end_time >= period_start_time) FROM job_run_timeline),
rated AS (SELECT *, CASE WHEN total_rows > 0 THEN passed / total_rows ELSE 1.0 END AS pass_rate FROM r)
SELECT *, pass_rate < 0.95 AS flagged FROM rated
UNION ALL
SELECT 'OVERALL', NULL, sum(total_rows), sum(passed), avg(pass_rate), avg(pass_rate) < 0.95 FROM rated
"""
