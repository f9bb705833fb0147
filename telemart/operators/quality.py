"""Data quality and access control: counts, NULL profiles, duplicate keys, freshness, rule pass
rates, orphan keys, quarantine, workspace filtering and masking."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemart.operators.sizing import broadcast_if_small

# Freshness tiers in hours by table; tables not listed are daily (24 h).
FRESHNESS_TIERS = {"node_timeline": 1, "query_history": 1, "audit_log": 1,
                   "job_run_timeline": 4, "job_task_run_timeline": 4}
DEFAULT_TIER_HOURS = 24

# Event-time column of each raw table.
EVENT_TIME_COLUMNS = {
    "billing_usage": "usage_start_time", "list_prices": "price_start_time",
    "clusters": "change_time", "warehouses": "change_time", "jobs": "change_time",
    "declarative_flows": "change_time", "job_run_timeline": "period_start_time",
    "job_task_run_timeline": "period_start_time", "node_timeline": "start_time",
    "query_history": "start_time", "audit_log": "event_time", "load_ledger": "last_updated",
}

# Natural keys checked for repeats.
NATURAL_KEYS = {
    "billing_usage": ["record_id"], "query_history": ["statement_id"], "audit_log": ["event_id"],
    "node_timeline": ["cluster_id", "instance_id", "start_time"],
    "job_run_timeline": ["job_run_id", "period_start_time"],
    "clusters": ["cluster_id", "change_time"],
}

QUALITY_THRESHOLD = 0.95
ACCESS_BROADCAST_ROWS = 1_000_000


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One (table, count) row per table, repeated rows included."""
    return _union([df.agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(name).alias("table_name"), "row_count")
                   for name, df in tables.items()])


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """NULL count and percent per top-level column in one pass over the table."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_null_{i}")
                   for i, c in enumerate(cols)])
    stacked = agg.select("_n", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("null_count"))
        for i, c in enumerate(cols)])).alias("_c"))
    return stacked.select(
        F.lit(table_name).alias("table_name"), "_c.column_name",
        F.col("_c.null_count").cast("bigint").alias("null_count"),
        F.when(F.col("_n") > 0, F.lit(100.0) * F.col("_c.null_count") / F.col("_n"))
        .otherwise(F.lit(0.0)).alias("null_percent"))


def duplicate_keys(df: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """Rows, distinct key tuples (NULL a value of its own) and rows repeating a seen key."""
    agg = df.agg(F.count(F.lit(1)).alias("total_rows"),
                 F.count_distinct(F.struct(*keys)).alias("distinct_keys"))
    return agg.select(F.lit(table_name).alias("table_name"),
                      F.lit(",".join(keys)).alias("key_columns"), "total_rows", "distinct_keys",
                      (F.col("total_rows") - F.col("distinct_keys")).alias("duplicate_count"))


def freshness(df: DataFrame, table_name: str, time_col: str, as_of) -> DataFrame:
    """Latest event time, lag behind as_of in hours, the table's tier and whether it is fresh."""
    tier = FRESHNESS_TIERS.get(table_name, DEFAULT_TIER_HOURS)
    t = F.lit(as_of).cast("timestamp")
    agg = df.agg(F.max(time_col).alias("latest_time"))
    lag = (F.unix_micros(t) - F.unix_micros("latest_time")) / F.lit(3.6e9)
    return agg.select(F.lit(table_name).alias("table_name"), "latest_time",
                      lag.alias("lag_hours"), F.lit(tier).cast("int").alias("tier_hours"),
                      (lag <= F.lit(tier)).alias("is_fresh"))


def check_rules(rules: list[tuple[str, str, DataFrame, Column]],
                threshold: float = QUALITY_THRESHOLD) -> DataFrame:
    """Pass rate per rule (NULL fails; 1.0 for an empty table) and an OVERALL row: mean of the
    pass rates, totals summed; flagged below the threshold."""
    per_rule = _union([
        df.agg(F.count(F.lit(1)).alias("total_rows"),
               F.count_if(F.coalesce(pred, F.lit(False))).alias("passed"))
        .select(F.lit(rid).alias("rule_id"), F.lit(table).alias("table_name"),
                "total_rows", "passed")
        for rid, table, df, pred in rules])
    rated = per_rule.withColumn(
        "pass_rate", F.when(F.col("total_rows") > 0, F.col("passed") / F.col("total_rows"))
        .otherwise(F.lit(1.0)))
    overall = rated.agg(F.lit("OVERALL").alias("rule_id"),
                        F.lit(None).cast("string").alias("table_name"),
                        F.sum("total_rows").alias("total_rows"), F.sum("passed").alias("passed"),
                        F.avg("pass_rate").alias("pass_rate"))
    return rated.unionByName(overall).withColumn("flagged", F.col("pass_rate") < threshold)


def orphan_keys(fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str,
                check_name: str) -> DataFrame:
    """Distinct non-NULL fact keys with no dimension row, and how many fact rows carry each.

    Fact keys are counted first (partial aggregate), so the anti-join sees one row per key.
    """
    counted = (fact.where(F.col(fact_key).isNotNull())
               .groupBy(F.col(fact_key).alias("key_value")).agg(F.count(F.lit(1)).alias("fact_rows")))
    known = dim.select(F.col(dim_key).alias("key_value"))
    return (counted.join(known, "key_value", "left_anti")
            .select(F.lit(check_name).alias("check_name"), "key_value", "fact_rows"))


def usage_reasons() -> Column:
    """Validation failures of a raw usage row, in order."""
    return F.array_compact(F.array(
        F.when(F.col("sku_name").rlike("[^A-Z0-9_]"), F.lit("SKU_FORMAT")),
        F.when((F.col("usage_quantity") < 0) & (F.col("record_type") != F.lit("RETRACTION")),
               F.lit("NEGATIVE_QUANTITY")),
        F.when(F.col("usage_end_time") <= F.col("usage_start_time"), F.lit("TIME_ORDER")),
        F.when(F.datediff("ingestion_date", "usage_date") > 7, F.lit("LATE_INGEST"))))


def quarantine_usage(usage: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows with reasons, clean rows). Every input row lands in exactly one."""
    tagged = usage.withColumn("reasons", usage_reasons())
    clean = tagged.where(F.size("reasons") == 0).drop("reasons")
    return tagged.where(F.size("reasons") > 0), clean


def repaired_usage(usage: DataFrame) -> DataFrame:
    """Usage rows whose SKU has no white space at its ends and capital letters only. Nothing else is
    guessed at."""
    sku = F.regexp_replace("sku_name", r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    return usage.withColumn("sku_name", F.translate(sku, "abcdefghijklmnopqrstuvwxyz",
                                                    "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))


def filter_by_workspace(df: DataFrame, access: DataFrame, user: str) -> DataFrame:
    """Rows of the workspaces listed for ``user`` in ``access`` (user, workspace_id); exact text.

    The user's access list is size-checked and broadcast into a semi-join.
    """
    allowed = (access.where(F.col("user") == F.lit(user)).select("workspace_id").distinct())
    allowed = broadcast_if_small(allowed, ACCESS_BROADCAST_ROWS)
    return df.join(allowed, "workspace_id", "left_semi")


# A single-quoted SQL string literal (a doubled quote inside belongs to it).
# Possessive, so that the length of a literal costs no stack.
SQL_STRING_LITERAL = r"'[^']*+(?:''[^']*+)*+'"
# A number standing alone: digits with an optional fraction, not touching a letter, digit or '_'.
SQL_NUMBER = r"(?<![\p{L}\p{N}_])\d++(?:\.\d++)?+(?![\p{L}\p{N}_])"


def mask_email(col: Column) -> Column:
    """Everything before the last '@' becomes '***'; text without '@' is unchanged."""
    return F.when(col.contains("@"), F.regexp_replace(col, r"(?s)^.*@", "***@")).otherwise(col)


def mask_sql_literals(col: Column) -> Column:
    """String literals become '?' (quoted) and standalone numbers ?; masking twice changes
    nothing more."""
    return F.regexp_replace(F.regexp_replace(col, SQL_STRING_LITERAL, "'?'"), SQL_NUMBER, "?")
