"""Usage and cost jobs over the raw tables under a root folder.

Each function takes ``(spark, root)`` plus report parameters and returns a lazy DataFrame; nothing
is collected. They are the entry points a scheduler or notebook calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemart.operators import enrich, gold, quality, reports, silver, tagging, warehouses
from telemart.operators.silver import SILVER_USAGE_COLUMNS
from telemart.plans import common
from telemart.session import new_run_dir
from telemart.sources import sinks
from telemart.sources.tables import Raw


def silver_billing_usage(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Cleaned usage: one row per record id, the latest delivery winning. Upserts into the stored
    table by record id and returns the table."""
    usage = common.silver_usage(Raw(spark, root)).select(*SILVER_USAGE_COLUMNS)
    path = f"{out_root or new_run_dir(spark, 'silver')}/billing_usage"
    if sinks.table_exists(spark, path):
        changing = [c for c in usage.columns if c != "record_id"]
        silver.upsert_table(spark, path, usage, ["record_id"], changing, "usage_date")
    else:
        sinks.overwrite(usage, path, ["usage_date"], reads_target=False)
    return sinks.read_known(spark, path, usage.schema).select(*usage.columns)


def silver_list_prices(spark: SparkSession, root: str) -> DataFrame:
    """One list price per SKU, cloud and effective start."""
    return silver.silver_list_prices(Raw(spark, root).list_prices)


def price_usage(spark: SparkSession, root: str) -> DataFrame:
    """Every usage record priced at the list price in force at its start."""
    return common.priced_usage(Raw(spark, root)).select(*enrich.PRICED_COLUMNS)


def fct_billing_usage(spark: SparkSession, root: str) -> DataFrame:
    """Usage fact with surrogate keys, hour and the seven allocation tags."""
    return gold.fct_billing_usage(common.silver_usage(Raw(spark, root)))


def dim_sku(spark: SparkSession, root: str) -> DataFrame:
    """SKU dimension: one row per SKU and cloud seen in usage."""
    return gold.dim_sku(common.silver_usage(Raw(spark, root)))


def attribute_cost(spark: SparkSession, root: str) -> DataFrame:
    """Each priced record's seven tags with usage -> compute -> job fallback."""
    return common.attributed_cost(Raw(spark, root)).select(*tagging.ATTRIBUTED_COLUMNS)


def cost_showback(spark: SparkSession, root: str,
                  by: tuple[str, ...] = ("cost_center", "environment")) -> DataFrame:
    """Records, quantity and list cost by workspace and the chosen tags."""
    return reports.cost_showback(common.attributed_cost(Raw(spark, root)), by)


def cost_showback_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Cost by workspace and cost centre with subtotals and a grand total."""
    return reports.cost_showback_rollup(common.attributed_cost(Raw(spark, root)))


def cost_trends(spark: SparkSession, root: str, multiple: float = 2.0) -> DataFrame:
    """Daily workspace cost against its prior seven-day mean, with an alert flag."""
    return reports.cost_trends(common.priced_usage(Raw(spark, root)), multiple)


def top_cost_jobs(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k jobs with the highest list cost."""
    return reports.top_cost_jobs(common.priced_usage(Raw(spark, root)), k)


def split_warehouse_cost(spark: SparkSession, root: str) -> DataFrame:
    """What each SQL warehouse cost, split among the users whose statements ran on it."""
    raw = Raw(spark, root)
    usage = silver.silver_billing_usage(raw.billing_usage.select(
        "record_id", "workspace_id", "sku_name", "cloud", "usage_start_time", "usage_end_time",
        "usage_quantity", "record_type", "ingestion_date", "usage_metadata"))
    return warehouses.split_warehouse_cost(
        enrich.price_usage(usage, common.silver_prices(raw)),
        common.statements_with(raw, "executed_by", "executed_by_user_id"))


def bridge_workflow_compute(spark: SparkSession, root: str) -> DataFrame:
    """Job runs to the clusters their usage names, with each run's main cluster."""
    return enrich.bridge_workflow_compute(common.silver_usage(Raw(spark, root)))


def quarantine_bad_rows(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Splits raw usage into a quarantine table (rows failing validation, with their reasons) and a
    table of clean rows; returns the quarantine."""
    return split_usage(spark, root, out_root or new_run_dir(spark, "validated")).select(
        "record_id", "sku_name", "usage_quantity", "usage_date", "ingestion_date", "reasons")


def split_usage(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Writes ``billing_usage`` and ``billing_usage_quarantine`` under the folder and returns the latter.
    Each quarantined row gets an id of its own, since records may occur several times."""
    bad, clean = quality.quarantine_usage(Raw(spark, root).billing_usage)
    sinks.store(clean.withColumn(QUARANTINE_ID, F.lit(None).cast("string")), f"{folder}/billing_usage")
    return sinks.store(bad.withColumn(QUARANTINE_ID, F.expr("uuid()")),
                       f"{folder}/billing_usage_quarantine", ["usage_date"])


QUARANTINE_ID = "quarantine_id"


def release_repaired(spark: SparkSession, folder: str) -> DataFrame:
    """Repairs the quarantined rows under the folder, checks them again and moves those that now pass
    to the clean rows. Returns one row for each quarantined row and what became of it.

    Released rows keep their quarantine id. Where a run broke off between the two writes, the next one
    finds them among the clean rows and only takes them out of the quarantine.
    """
    clean_path, path = f"{folder}/billing_usage", f"{folder}/billing_usage_quarantine"
    stored = sinks.read_evolving(spark, path)
    checked = sinks.materialize(quality.repaired_usage(stored).withColumn(
        "remaining_reasons", quality.usage_reasons()).withColumn(
        "released", F.size("remaining_reasons") == 0))
    clean = sinks.read_evolving(spark, clean_path)
    arrived = clean.where(F.col(QUARANTINE_ID).isNotNull()).select(QUARANTINE_ID)
    released = checked.where("released")
    new = sinks.materialize(released.join(arrived, QUARANTINE_ID, "left_anti"))
    if not new.isEmpty():
        sinks.append(new.select(*clean.columns), clean_path)
    days = {(day,) for (day,) in released.select("usage_date").distinct().collect()}
    if days:
        left = stored.where(F.col("usage_date").isin([day for (day,) in days])).join(
            released.select(QUARANTINE_ID), QUARANTINE_ID, "left_anti")
        sinks.replace_partitions(left.select(*stored.columns), path, ["usage_date"], days)
    return checked.select("record_id", "sku_name", "reasons", "remaining_reasons", "released")


def reprocess_quarantine(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Releases repaired usage rows from the quarantine, which is first built if there is none."""
    folder = out_root or new_run_dir(spark, "validated")
    if not sinks.table_exists(spark, f"{folder}/billing_usage_quarantine"):
        split_usage(spark, root, folder)
    return release_repaired(spark, folder)


def flow_performance_report(spark: SparkSession, root: str) -> DataFrame:
    """Per declarative flow: success rate, duration and cost of its updates."""
    raw = Raw(spark, root)
    return reports.flow_performance_report(common.silver_flow_updates(raw), common.priced_usage(raw))


def idle_cluster_cost(spark: SparkSession, root: str) -> DataFrame:
    """List cost spent on idle or oversized clusters."""
    raw = Raw(spark, root)
    eff = reports.resource_efficiency(common.silver_nodes(raw), common.dim_compute(raw))
    return reports.idle_cluster_cost(eff, common.priced_usage(raw))


def flagship(spark: SparkSession, root: str) -> DataFrame:
    """What did each cost centre spend per workspace and day? (Priced, attributed usage.)"""
    attributed = common.attributed_cost(Raw(spark, root))
    return (attributed.groupBy("workspace_id", "usage_date", "cost_center")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("total_cost").isNull()).alias("unpriced_count"),
                 F.coalesce(F.sum("total_cost"), F.lit(0)).cast(reports.COST).alias("total_cost")))


# Reference SQL (DuckDB, raw tables as views) for the usage queries whose result SQL states
# exactly. Used by the tests to check the Spark plans.

SILVER_LIST_PRICES_SQL = """
SELECT sku_name, cloud, price_start_time, price_end_time, currency_code, usage_unit, list_price
FROM (
  SELECT *, row_number() OVER (PARTITION BY sku_name, cloud, price_start_time
        ORDER BY list_price DESC, price_end_time IS NOT NULL DESC, price_end_time DESC NULLS LAST) AS rn
  FROM (SELECT *, CAST(coalesce(pricing."default", 0) AS DECIMAL(18,6)) AS list_price FROM list_prices)
) WHERE rn = 1
"""

PRICE_USAGE_SQL = """
WITH u AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id
          ORDER BY ingestion_date DESC, usage_quantity DESC, usage_start_time DESC, record_type DESC,
                                   usage_end_time DESC) AS rn FROM billing_usage) WHERE rn = 1),
p AS (""" + SILVER_LIST_PRICES_SQL + """),
iv AS (
  SELECT *, CASE WHEN price_end_time IS NULL THEN nxt WHEN nxt IS NULL THEN price_end_time
                 ELSE least(price_end_time, nxt) END AS valid_to
  FROM (SELECT *, lead(price_start_time) OVER (PARTITION BY sku_name, cloud
                                                ORDER BY price_start_time) AS nxt FROM p))
SELECT u.record_id, u.workspace_id, u.sku_name, u.cloud, u.usage_start_time, u.usage_quantity,
       iv.list_price,
       CAST(CAST(u.usage_quantity AS DECIMAL(38,12)) * iv.list_price AS DECIMAL(37,12)) AS total_cost
FROM u LEFT JOIN iv ON u.sku_name = iv.sku_name AND u.cloud = iv.cloud
  AND iv.price_start_time <= u.usage_start_time
  AND (iv.valid_to IS NULL OR u.usage_start_time < iv.valid_to)
"""

COST_TRENDS_SQL = """
WITH pr AS (""" + PRICE_USAGE_SQL + """),
d AS (
  SELECT pr.workspace_id, b.usage_date, CAST(coalesce(sum(pr.total_cost), 0) AS DECIMAL(38,12)) AS daily_cost
  FROM pr JOIN (SELECT DISTINCT record_id, usage_date FROM (
      SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY ingestion_date DESC,
                                   usage_quantity DESC, usage_start_time DESC, record_type DESC,
                                   usage_end_time DESC) AS rn FROM billing_usage) WHERE rn = 1) b
    ON pr.record_id = b.record_id
  GROUP BY 1, 2)
SELECT d.workspace_id, d.usage_date, d.daily_cost,
  CASE WHEN (SELECT min(usage_date) FROM d d3 WHERE d3.workspace_id = d.workspace_id) < d.usage_date
       THEN coalesce((SELECT sum(CAST(d2.daily_cost AS DOUBLE)) FROM d d2
                      WHERE d2.workspace_id = d.workspace_id
                        AND d2.usage_date >= d.usage_date - 7 AND d2.usage_date < d.usage_date), 0) / 7.0
  END AS prior_7d_avg
FROM d
"""

COST_TRENDS_ALERT_SQL = """
SELECT workspace_id, usage_date, daily_cost, prior_7d_avg,
       coalesce(prior_7d_avg > 0 AND CAST(daily_cost AS DOUBLE) > 2.0 * prior_7d_avg, false) AS alert
FROM (""" + COST_TRENDS_SQL + """)
"""

TOP_COST_JOBS_SQL = """
WITH pr AS (""" + PRICE_USAGE_SQL + """),
u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY ingestion_date DESC,
                      usage_quantity DESC, usage_start_time DESC, record_type DESC,
                                   usage_end_time DESC) AS rn FROM billing_usage) WHERE rn = 1),
j AS (
  SELECT u.workspace_id, u.usage_metadata.job_id AS job_id,
         CAST(sum(pr.total_cost) AS DECIMAL(38,12)) AS total_cost, count(*) AS record_count,
         count(DISTINCT u.usage_metadata.job_run_id) AS run_count
  FROM u JOIN pr ON u.record_id = pr.record_id
  WHERE u.usage_metadata.job_id IS NOT NULL GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY total_cost DESC NULLS LAST, workspace_id, job_id) AS INTEGER) AS rank,
       workspace_id, job_id, total_cost, record_count, run_count
FROM j ORDER BY rank LIMIT 20
"""

DIM_SKU_SQL = """
WITH u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY ingestion_date DESC,
                      usage_quantity DESC, usage_start_time DESC, record_type DESC,
                                   usage_end_time DESC) AS rn FROM billing_usage) WHERE rn = 1)
SELECT sha256(sku_name || '|' || cloud) AS sku_sk, sku_name, cloud, usage_unit, usage_type
FROM (SELECT *, row_number() OVER (PARTITION BY sku_name, cloud
        ORDER BY usage_start_time DESC, usage_unit DESC NULLS LAST, usage_type DESC NULLS LAST) AS r FROM u)
WHERE r = 1
"""

BRIDGE_WORKFLOW_COMPUTE_SQL = """
WITH u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY ingestion_date DESC,
                      usage_quantity DESC, usage_start_time DESC, record_type DESC,
                                   usage_end_time DESC) AS rn FROM billing_usage) WHERE rn = 1),
g AS (
  SELECT workspace_id, usage_metadata.job_id AS job_id, usage_metadata.job_run_id AS job_run_id,
         usage_metadata.cluster_id AS cluster_id, sum(usage_quantity) AS usage_quantity
  FROM u WHERE usage_metadata.job_run_id IS NOT NULL AND usage_metadata.cluster_id IS NOT NULL
  GROUP BY 1, 2, 3, 4)
SELECT workspace_id, job_id, job_run_id, cluster_id,
       sha256(workspace_id || '|CLUSTER|' || cluster_id) AS compute_sk, usage_quantity,
       row_number() OVER (PARTITION BY workspace_id, job_run_id
                          ORDER BY usage_quantity DESC, cluster_id ASC, job_id ASC) = 1 AS is_primary
FROM g
"""

QUARANTINE_BAD_ROWS_SQL = """
SELECT record_id, sku_name, usage_quantity, usage_date, ingestion_date, reasons FROM (
  SELECT *, list_filter([
      CASE WHEN regexp_matches(sku_name, '[^A-Z0-9_]') THEN 'SKU_FORMAT' END,
      CASE WHEN usage_quantity < 0 AND record_type <> 'RETRACTION' THEN 'NEGATIVE_QUANTITY' END,
      CASE WHEN usage_end_time <= usage_start_time THEN 'TIME_ORDER' END,
      CASE WHEN ingestion_date - usage_date > 7 THEN 'LATE_INGEST' END], lambda x: x IS NOT NULL) AS reasons
  FROM billing_usage) WHERE len(reasons) > 0
"""
