"""Joins and enrichment: pricing, run cost, run-to-cluster bridge, utilisation and IO totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemart.functions.keys import surrogate_key
from telemart.operators.sizing import broadcast_if_small

# Above this many price rows the price list is joined by shuffle instead of broadcast.
PRICE_BROADCAST_ROWS = 200_000


def price_intervals(prices: DataFrame) -> DataFrame:
    """Each silver price with the end of its validity: the earlier of its own end time and the
    next price start of the same SKU and cloud (open when neither)."""
    w = Window.partitionBy("sku_name", "cloud").orderBy("price_start_time")
    nxt = F.lead("price_start_time").over(w)
    return prices.withColumn(
        "valid_to",
        F.when(F.col("price_end_time").isNull(), nxt)
        .when(nxt.isNull(), F.col("price_end_time"))
        .otherwise(F.least("price_end_time", nxt)))


def price_usage(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Usage records with the list price in force at their start and the exact cost.

    As-of join on exact (SKU, cloud) text with ``start <= usage_start_time < end``. The price list
    is small and its size is checked before it is broadcast; beyond the bound it is a shuffled
    equi-join with the range as residual (adaptive skew handling splits a hot SKU). Unpriced
    records stay with NULL price and cost. ``total_cost`` is decimal(37,12), negative for
    retractions.
    """
    iv = price_intervals(prices).select(
        F.col("sku_name").alias("_p_sku"), F.col("cloud").alias("_p_cloud"),
        F.col("price_start_time").alias("_p_from"), F.col("valid_to").alias("_p_to"),
        "list_price")
    iv = broadcast_if_small(iv, PRICE_BROADCAST_ROWS)
    cond = [(F.col("sku_name") == F.col("_p_sku")), (F.col("cloud") == F.col("_p_cloud")),
            (F.col("_p_from") <= F.col("usage_start_time")),
            (F.col("_p_to").isNull() | (F.col("usage_start_time") < F.col("_p_to")))]
    priced = usage.join(iv, on=cond, how="left").drop("_p_sku", "_p_cloud", "_p_from", "_p_to")
    return priced.withColumn("total_cost", F.col("usage_quantity") * F.col("list_price"))


PRICED_COLUMNS = ["record_id", "workspace_id", "sku_name", "cloud", "usage_start_time",
                  "usage_quantity", "list_price", "total_cost"]


def bridge_workflow_compute(usage: DataFrame) -> DataFrame:
    """Distinct (run, cluster) pairs named together in usage metadata, with their usage, and the
    run's main cluster (largest usage; ties, the smaller cluster id)."""
    meta = F.col("usage_metadata")
    pairs = (usage.where(meta.getItem("job_run_id").isNotNull()
                         & meta.getItem("cluster_id").isNotNull())
             .groupBy("workspace_id", meta.getItem("job_id").alias("job_id"),
                      meta.getItem("job_run_id").alias("job_run_id"),
                      meta.getItem("cluster_id").alias("cluster_id"))
             .agg(F.sum("usage_quantity").alias("usage_quantity")))
    w = Window.partitionBy("workspace_id", "job_run_id").orderBy(
        F.col("usage_quantity").desc(), F.col("cluster_id").asc(), F.col("job_id").asc())
    return pairs.select(
        "workspace_id", "job_id", "job_run_id", "cluster_id",
        surrogate_key("workspace_id", F.lit("CLUSTER"), "cluster_id").alias("compute_sk"),
        "usage_quantity", (F.row_number().over(w) == 1).alias("is_primary"))


def run_cost(runs: DataFrame, priced: DataFrame) -> DataFrame:
    """Per run: usage records naming it, units, units per hour and list cost.

    Records are pre-aggregated per (workspace, run) before the join, so the join input is one row
    per run on both sides.
    """
    per_run = (priced.where(F.col("usage_metadata").getItem("job_run_id").isNotNull())
               .groupBy("workspace_id",
                        F.col("usage_metadata").getItem("job_run_id").alias("run_id"))
               .agg(F.count(F.lit(1)).alias("record_count"),
                    F.sum("usage_quantity").alias("units"),
                    F.sum("total_cost").alias("cost")))
    out = runs.select("workspace_id", "run_id", "duration_ms").join(
        per_run, ["workspace_id", "run_id"], "left")
    hours = F.col("duration_ms") / F.lit(3_600_000.0)
    return out.select(
        "workspace_id", "run_id",
        F.coalesce("record_count", F.lit(0)).cast("bigint").alias("record_count"),
        "units", "cost",
        F.when((F.col("duration_ms") > 0) & F.col("units").isNotNull(),
               F.col("units").cast("double") / hours).alias("units_per_hour"))


def run_utilization(runs: DataFrame, usage: DataFrame, samples: DataFrame) -> DataFrame:
    """Per run: mean CPU (user + system) and memory of its clusters' node samples that start
    within [run start, run end], both ends included.

    A run's clusters are those its usage records name. The range join is bucketed by hour: each
    run is exploded to the hours it spans; hours wholly inside the run use per-hour partial sums of
    the samples, and only the first and last hour join individual samples. So a long run on a busy
    shared cluster costs one row per hour, not one per sample.
    """
    meta = F.col("usage_metadata")
    clusters = (usage.where(meta.getItem("job_run_id").isNotNull()
                            & meta.getItem("cluster_id").isNotNull())
                .select("workspace_id", meta.getItem("job_run_id").alias("run_id"),
                        meta.getItem("cluster_id").alias("cluster_id"))
                .distinct())
    spans = (runs.where(F.col("end_time").isNotNull() & (F.col("end_time") >= F.col("start_time")))
             .select("workspace_id", "run_id", F.col("start_time").alias("_s"),
                     F.col("end_time").alias("_e"))
             .join(clusters, ["workspace_id", "run_id"]))
    hours = spans.withColumn("hour", F.explode(F.sequence(
        F.date_trunc("hour", "_s"), F.date_trunc("hour", "_e"), F.expr("INTERVAL 1 HOUR"))))
    full = (F.col("hour") >= F.col("_s")) & (F.col("hour") + F.expr("INTERVAL 1 HOUR") <= F.col("_e"))

    s = samples.select(
        "workspace_id", "cluster_id", "start_time",
        F.date_trunc("hour", "start_time").alias("hour"),
        (F.col("cpu_user_percent") + F.col("cpu_system_percent")).alias("cpu"),
        F.col("mem_used_percent").alias("mem"))
    hourly = (s.groupBy("workspace_id", "cluster_id", "hour")
              .agg(F.sum("cpu").alias("cpu_sum"), F.count("cpu").alias("cpu_n"),
                   F.sum("mem").alias("mem_sum"), F.count("mem").alias("mem_n"),
                   F.count(F.lit(1)).alias("n")))
    keys = ["workspace_id", "cluster_id", "hour"]
    inner = (hours.where(full).join(hourly, keys)
             .select("workspace_id", "run_id", "cpu_sum", "cpu_n", "mem_sum", "mem_n", "n"))
    edge = (hours.where(~full).join(s, keys)
            .where((F.col("start_time") >= F.col("_s")) & (F.col("start_time") <= F.col("_e")))
            .groupBy("workspace_id", "run_id")
            .agg(F.sum("cpu").alias("cpu_sum"), F.count("cpu").alias("cpu_n"),
                 F.sum("mem").alias("mem_sum"), F.count("mem").alias("mem_n"),
                 F.count(F.lit(1)).alias("n")))
    per_run = (inner.unionByName(edge).groupBy("workspace_id", "run_id")
               .agg(F.sum("cpu_sum").alias("cpu_sum"), F.sum("cpu_n").alias("cpu_n"),
                    F.sum("mem_sum").alias("mem_sum"), F.sum("mem_n").alias("mem_n"),
                    F.sum("n").alias("n")))
    out = runs.select("workspace_id", "run_id", "end_time").join(
        per_run, ["workspace_id", "run_id"], "left")
    has_end = F.col("end_time").isNotNull()
    return out.select(
        "workspace_id", "run_id",
        F.when(has_end & (F.col("cpu_n") > 0), F.col("cpu_sum") / F.col("cpu_n"))
        .alias("avg_cpu_percent"),
        F.when(has_end & (F.col("mem_n") > 0), F.col("mem_sum") / F.col("mem_n"))
        .alias("avg_mem_percent"),
        F.when(has_end, F.coalesce("n", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
        .alias("sample_count"))


IO_SUM_COLUMNS = ["read_rows", "read_bytes", "read_files", "read_partitions", "written_rows",
                  "written_bytes", "shuffle_read_bytes", "spilled_local_bytes",
                  "execution_duration_ms", "waiting_for_compute_duration_ms",
                  "waiting_at_capacity_duration_ms"]


def run_io_totals(queries: DataFrame) -> DataFrame:
    """Per (workspace, job run): statement count, IO sums and mean cache ratio of the statements
    the run issued."""
    run_id = F.col("query_source.job_info.job_run_id")
    return (queries.where(run_id.isNotNull())
            .groupBy("workspace_id", run_id.alias("run_id"))
            .agg(F.count(F.lit(1)).alias("statement_count"),
                 *[F.sum(c).cast("bigint").alias(c) for c in IO_SUM_COLUMNS],
                 (F.avg("read_io_cache_percent") / F.lit(100.0)).alias("cache_ratio")))
