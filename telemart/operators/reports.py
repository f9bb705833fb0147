"""Reports over the star schema: cost showback and trends, efficiency, query and workflow
performance, user activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


COST = T.DecimalType(38, 12)


def _cost_measures() -> list[Column]:
    return [F.count(F.lit(1)).alias("records"),
            F.sum("usage_quantity").alias("total_quantity"),
            F.coalesce(F.sum("total_cost"), F.lit(0)).cast(COST).alias("total_cost"),
            F.count_if(F.col("total_cost").isNull()).alias("unpriced_count")]


def cost_showback(attributed: DataFrame, by: tuple[str, ...] = ("cost_center", "environment")
                  ) -> DataFrame:
    """Records, quantity, list cost and unpriced count by workspace and the chosen tags."""
    return attributed.groupBy("workspace_id", *by).agg(*_cost_measures())


def cost_showback_rollup(attributed: DataFrame) -> DataFrame:
    """Cost by workspace and cost centre with per-workspace subtotals and a grand total.

    ``level`` is 2 for (workspace, cost centre), 1 for a workspace subtotal, 0 for the total.
    """
    agg = attributed.rollup("workspace_id", "cost_center").agg(
        F.grouping_id().alias("_g"), *_cost_measures())
    level = F.when(F.col("_g") == 0, 2).when(F.col("_g") == 1, 1).otherwise(0).cast("int")
    return agg.select(level.alias("level"), "workspace_id", "cost_center", "records",
                      "total_quantity", "total_cost", "unpriced_count")


def cost_trends(priced: DataFrame, multiple: float = 2.0) -> DataFrame:
    """Daily cost per workspace against the mean of its previous seven calendar days (days with
    no records count 0; NULL before the workspace's first day), alerting above ``multiple``×."""
    daily = (priced.groupBy("workspace_id", "usage_date")
             .agg(F.coalesce(F.sum("total_cost"), F.lit(0)).cast(COST).alias("daily_cost"))
             .withColumn("_d", F.unix_date("usage_date")))
    w7 = Window.partitionBy("workspace_id").orderBy("_d").rangeBetween(-7, -1)
    first = Window.partitionBy("workspace_id")
    prior_sum = F.sum(F.col("daily_cost").cast("double")).over(w7)
    prior = F.when(F.min("_d").over(first) < F.col("_d"),
                   F.coalesce(prior_sum, F.lit(0.0)) / F.lit(7.0))
    out = daily.withColumn("prior_7d_avg", prior)
    alert = (F.col("prior_7d_avg") > 0) & (
        F.col("daily_cost").cast("double") > F.lit(multiple) * F.col("prior_7d_avg"))
    return out.select("workspace_id", "usage_date", "daily_cost", "prior_7d_avg",
                      F.coalesce(alert, F.lit(False)).alias("alert"))


def top_cost_jobs(priced: DataFrame, k: int = 20) -> DataFrame:
    """The k jobs with the highest list cost, with record and distinct run counts.

    Ranking is a top-k (per-partition top k, then a merge), never a global sort or window.
    """
    meta = F.col("usage_metadata")
    per_job = (priced.where(meta.getItem("job_id").isNotNull())
               .groupBy("workspace_id", meta.getItem("job_id").alias("job_id"))
               .agg(F.sum("total_cost").cast(COST).alias("total_cost"),
                    F.count(F.lit(1)).alias("record_count"),
                    F.countDistinct(meta.getItem("job_run_id")).alias("run_count")))
    top = per_job.orderBy(F.col("total_cost").desc_nulls_last(), "workspace_id", "job_id").limit(k)
    w = Window.orderBy(F.col("total_cost").desc_nulls_last(), "workspace_id", "job_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "workspace_id", "job_id",
                      "total_cost", "record_count", "run_count")


def resource_efficiency(samples: DataFrame, dim_compute: DataFrame, idle_cpu: float = 10.0,
                        oversized_cpu: float = 30.0, oversized_mem: float = 40.0) -> DataFrame:
    """Per cluster: mean CPU (user + system) and memory over its samples, idle and oversized
    flags. Samples are aggregated first; the name lookup joins one row per cluster."""
    agg = samples.groupBy("workspace_id", "cluster_id").agg(
        F.count(F.lit(1)).alias("sample_count"),
        F.avg(F.col("cpu_user_percent") + F.col("cpu_system_percent")).alias("avg_cpu_percent"),
        F.avg("mem_used_percent").alias("avg_mem_percent"))
    names = (dim_compute.where(F.col("compute_type") == F.lit("CLUSTER"))
             .select("workspace_id", F.col("compute_id").alias("cluster_id"),
                     F.col("name").alias("cluster_name")))
    out = agg.join(names, ["workspace_id", "cluster_id"], "left")
    cpu, mem = F.col("avg_cpu_percent"), F.col("avg_mem_percent")
    return out.select(
        "workspace_id", "cluster_id", "cluster_name", "sample_count", "avg_cpu_percent",
        "avg_mem_percent",
        F.coalesce(cpu < idle_cpu, F.lit(False)).alias("is_idle"),
        F.coalesce((cpu < oversized_cpu) & (mem < oversized_mem), F.lit(False))
        .alias("is_oversized"))


def idle_cluster_cost(efficiency: DataFrame, priced: DataFrame) -> DataFrame:
    """List cost on clusters flagged idle or oversized, per cluster with usage records."""
    flagged = efficiency.where(F.col("is_idle") | F.col("is_oversized")).select(
        "workspace_id", "cluster_id", "is_idle", "is_oversized", "avg_cpu_percent")
    cost = (priced.where(F.col("usage_metadata").getItem("cluster_id").isNotNull())
            .groupBy("workspace_id", F.col("usage_metadata").getItem("cluster_id").alias("cluster_id"))
            .agg(F.sum("usage_quantity").alias("total_quantity"),
                 F.coalesce(F.sum("total_cost"), F.lit(0)).cast(COST).alias("total_cost")))
    return flagged.join(cost, ["workspace_id", "cluster_id"]).select(
        "workspace_id", "cluster_id", "is_idle", "is_oversized", "avg_cpu_percent",
        "total_quantity", "total_cost")


def nearest_rank_percentiles(df: DataFrame, keys: list[str], value: str,
                             percents: dict[str, int]) -> DataFrame:
    """Exact nearest-rank percentiles per group: the smallest value with at least the given percent
    of the group's values at or below it (rank ``ceil(n * p / 100)`` in integer arithmetic).

    Values are first counted per (group, value), so the running count is over distinct values
    only; a hot group with many repeated durations stays small.
    """
    counted = (df.where(F.col(value).isNotNull())
               .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c")))
    w_run = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(*keys)
    cum = (counted.withColumn("_cum", F.sum("_c").over(w_run))
           .withColumn("_n", F.sum("_c").over(w_all)))
    aggs = [F.min(F.when(F.col("_cum") >= F.expr(f"(_n * {int(p)} + 99) div 100"), F.col(value)))
            .alias(name) for name, p in percents.items()]
    return cum.groupBy(*keys).agg(*aggs)


def query_performance_report(queries: DataFrame, slow_ms: int = 60_000) -> DataFrame:
    """Per compute and day: statement and failure counts, exact median and p95 duration, spill,
    cache ratio and a slow flag."""
    keys = ["compute_type", "compute_id", "start_date"]
    base = queries.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("statement_count"),
        F.count_if(F.col("execution_status") == F.lit("FAILED")).alias("failed_count"),
        F.sum("spilled_local_bytes").cast("bigint").alias("spill_bytes"),
        (F.avg("read_io_cache_percent") / F.lit(100.0)).alias("cache_ratio"))
    pct = nearest_rank_percentiles(queries, keys, "total_duration_ms",
                                   {"median_ms": 50, "p95_ms": 95})
    out = _join_null_safe(base, pct, keys)
    return out.select(*keys, "statement_count", "failed_count",
                      F.col("median_ms").cast("bigint"), F.col("p95_ms").cast("bigint"),
                      "spill_bytes", "cache_ratio",
                      F.coalesce(F.col("p95_ms") > slow_ms, F.lit(False)).alias("is_slow"))


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on keys where NULL matches NULL (a statement on unknown compute still groups)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


def approx_query_latency_percentiles(queries: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and p95 duration per compute and day (a mergeable sketch per group;
    relative rank error about 1/accuracy), for dashboards over very large histories."""
    keys = ["compute_type", "compute_id", "start_date"]
    d = F.col("total_duration_ms")
    return (queries.where(d.isNotNull()).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("statement_count"),
                 F.percentile_approx(d, [0.5, 0.95], accuracy).alias("_p"))
            .select(*keys, "statement_count", F.col("_p")[0].cast("bigint").alias("p50_ms"),
                    F.col("_p")[1].cast("bigint").alias("p95_ms")))


def workflow_performance_report(runs: DataFrame) -> DataFrame:
    """Per job: run count, success and SLA rates, mean duration and failures by error category.

    ``runs`` carries ``error_category`` and ``sla_met`` (see the metrics operators).
    """
    st = F.col("result_state")
    ok = F.count_if(st == F.lit("SUCCEEDED"))
    bad = F.count_if(st == F.lit("FAILED"))
    cat = F.col("error_category")
    return runs.groupBy("workspace_id", "workflow_id").agg(
        F.count(F.lit(1)).alias("run_count"),
        F.when((ok + bad) > 0, ok / (ok + bad)).alias("success_rate"),
        F.avg(F.col("sla_met").cast("double")).alias("sla_rate"),
        F.avg("duration_ms").alias("avg_duration_ms"),
        *[F.count_if((st == F.lit("FAILED")) & (cat == F.lit(c))).alias(f"{c.lower()}_count")
          for c in ("TIMEOUT", "MEMORY", "PERMISSION", "NETWORK", "UNKNOWN")])


def identity_key() -> Column:
    """An audit row's identity: user id, else e-mail, else service principal name."""
    return F.coalesce("user_id", "email", "service_principal_name")


def user_activity(audit: DataFrame) -> DataFrame:
    """Per identity and resource: events, failed attempts (status >= 400), first and last access."""
    return (audit.groupBy(identity_key().alias("user_key"), "resource_type", "resource_id")
            .agg(F.count(F.lit(1)).alias("event_count"),
                 F.count_if(F.col("status_code") >= 400).alias("failed_count"),
                 F.min("event_time").alias("first_access"),
                 F.max("event_time").alias("last_access")))


def approx_distinct_users(audit: DataFrame, log_registers: int = 14) -> DataFrame:
    """Distinct identities per workspace and day from mergeable sketches: exact while they are few
    (the sketch then lists their hashes), within about 1% beyond; exact event counts."""
    ident = identity_key()
    return (audit.where(ident.isNotNull())
            .groupBy("workspace_id", "event_date")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(ident, log_registers)).alias("approx_users"),
                 F.count(F.lit(1)).alias("event_count")))


def rightsize_clusters(samples: DataFrame, clusters: DataFrame, node_types: DataFrame) -> DataFrame:
    """Per cluster, the smallest node type that would have carried its workers' peak load.

    A type fits if it has the current type's number of GPUs and at least the cores and memory that were
    in use at the peak. The smallest has the fewest cores, then the least memory, then the first name.
    Without readings, a listed current type or a fitting type there is no recommendation.
    """
    key = ["workspace_id", "cluster_id"]

    def peak(value: Column) -> Column:
        return F.when(F.max(value) > 100, 100.0).otherwise(F.max(value))

    load = samples.where(~F.col("driver")).groupBy(*key).agg(
        F.round(peak(F.col("cpu_user_percent") + F.col("cpu_system_percent")), 2)
        .alias("peak_cpu_percent"),
        peak(F.col("mem_used_percent")).alias("peak_mem_percent"))
    current = clusters.groupBy(*key).agg(F.max(F.struct("change_time", "worker_node_type")).alias(
        "_last")).select(*key, F.col("_last.worker_node_type").alias("current_type"))
    listed = node_types.groupBy("node_type").agg(F.max(F.struct(
        "core_count", "memory_mb", F.coalesce("gpu_count", F.lit(0)).alias("gpu_count"))).alias("_t"))
    # The catalogue is short: each cluster sees the types with its number of GPUs, smallest first.
    choices = listed.groupBy(F.col("_t.gpu_count").alias("gpu_count")).agg(F.sort_array(F.collect_list(
        F.struct("_t.core_count", "_t.memory_mb", "node_type"))).alias("_choices"))
    own = listed.select(F.col("node_type").alias("current_type"), "_t.*")
    cores = F.col("core_count") * F.col("peak_cpu_percent") / 100
    memory = F.col("memory_mb") * F.col("peak_mem_percent") / 100
    best = F.get(F.filter("_choices", lambda t: (t["core_count"] >= cores)
                          & (t["memory_mb"] >= memory)), F.lit(0))
    return load.join(current, key, "left").join(own, "current_type", "left").join(
        choices, "gpu_count", "left").withColumn("_best", best).select(
        *key, "current_type", "peak_cpu_percent", "peak_mem_percent",
        F.col("_best.node_type").alias("recommended_type"),
        (F.col("core_count") - F.col("_best.core_count")).alias("saved_cores"))


def flow_performance_report(updates: DataFrame, priced: DataFrame) -> DataFrame:
    """Per declarative flow: success rate, mean duration and cost of its updates, and what of the cost
    went into failed ones. ``updates`` has one row per update, ``priced`` the usage records with cost."""
    cost = priced.groupBy("workspace_id", F.col("usage_metadata").getItem("dlt_update_id").alias(
        "update_id")).agg(F.sum("total_cost").alias("_cost"))
    state = F.col("result_state")
    ok, bad = F.count_if(state == "COMPLETED"), F.count_if(state == "FAILED")
    total = F.coalesce(F.sum("_cost"), F.lit(0)).cast(COST)
    return updates.join(cost, ["workspace_id", "update_id"], "left").groupBy(
        "workspace_id", "pipeline_id").agg(
        F.count("*").alias("update_count"), bad.alias("failed_count"),
        F.when(ok + bad > 0, ok / (ok + bad)).alias("success_rate"),
        F.avg((F.unix_micros("end_time") - F.unix_micros("start_time")) / 1000).alias(
            "avg_duration_ms"),
        total.alias("total_cost"),
        F.coalesce(F.sum(F.when(state == "FAILED", F.col("_cost"))), F.lit(0)).cast(COST).alias(
            "failed_cost"),
        F.when(ok > 0, total.cast("double") / ok).alias("cost_per_success"))


def query_shape_report(queries: DataFrame, masked: Column) -> DataFrame:
    """Time and data of all statements that differ only in literals, case or spacing. ``masked`` is the
    statement with its literals masked."""
    shape = F.trim(F.regexp_replace(F.lower(masked), r"[ \t\r\n]+", " "))

    def total(column: str, name: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).alias(name)

    return queries.where(F.col("statement_text").isNotNull()).groupBy(shape.alias("query_shape")).agg(
        F.count("*").alias("statement_count"),
        F.count_if(F.col("execution_status") == "FAILED").alias("failed_count"),
        F.count_distinct("executed_by").alias("user_count"),
        total("total_duration_ms", "total_duration_ms"), total("read_bytes", "read_bytes"),
        total("spilled_local_bytes", "spill_bytes"),
        F.min("start_time").alias("first_seen"), F.max("start_time").alias("last_seen"))
