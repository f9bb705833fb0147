"""Gold star schema: dimensions keyed by surrogate keys and facts that carry them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemart.functions.keys import surrogate_key, ts_text
from telemart.functions.tags import STANDARD_TAGS, extract_tag
from telemart.operators.history import current_versions


def dim_compute(compute_history: DataFrame) -> DataFrame:
    """Version in force of every cluster and warehouse, keyed ``sk(workspace, type, id)``."""
    return current_versions(compute_history).select(
        "compute_sk", "workspace_id", "compute_type", "compute_id", "name", "owner", "size_label",
        "worker_count", "max_workers", "tags", "delete_time", "valid_from")


def dim_workflow(workflow_history: DataFrame) -> DataFrame:
    """Version in force of every job and declarative flow, keyed ``sk(workspace, type, id)``."""
    return current_versions(workflow_history).select(
        "workflow_sk", "workspace_id", "workflow_type", "workflow_id", "name", "description",
        "creator_id", "run_as", "tags", "delete_time", "valid_from")


def dim_user(queries: DataFrame, audit: DataFrame) -> DataFrame:
    """Every identity with an id from statement history and the audit log, one row per id.

    The name is the non-NULL name seen latest (ties, the greatest text); an id named as a service
    principal in any audit row is a SERVICE_PRINCIPAL.
    """
    q = queries.select(F.col("executed_by_user_id").alias("user_id"),
                       F.col("executed_by").alias("user_name"), F.col("start_time").alias("seen"),
                       F.lit(False).alias("is_sp"))
    a = audit.select(F.col("user_identity.user_id").alias("user_id"),
                     F.coalesce("user_identity.email", "user_identity.service_principal_name")
                     .alias("user_name"),
                     F.col("event_time").alias("seen"),
                     F.col("user_identity.service_principal_name").isNotNull().alias("is_sp"))
    ids = q.unionByName(a).where(F.col("user_id").isNotNull())
    named = F.when(F.col("user_name").isNotNull(), F.struct("seen", "user_name"))
    agg = ids.groupBy("user_id").agg(
        F.max(named).alias("_latest"),
        F.max(F.col("is_sp").cast("int")).alias("_sp"),
        F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))
    return agg.select(
        surrogate_key("user_id").alias("user_sk"), "user_id",
        F.col("_latest.user_name").alias("user_name"),
        F.when(F.col("_sp") == 1, F.lit("SERVICE_PRINCIPAL")).otherwise(F.lit("USER"))
        .alias("user_type"),
        "first_seen", "last_seen")


def dim_sku(usage: DataFrame) -> DataFrame:
    """One row per (SKU, cloud) as written; unit and usage type of the latest record."""
    agg = usage.groupBy("sku_name", "cloud").agg(
        F.max(F.struct("usage_start_time", "usage_unit", "usage_type")).alias("_l"))
    return agg.select(surrogate_key("sku_name", "cloud").alias("sku_sk"), "sku_name", "cloud",
                      F.col("_l.usage_unit").alias("usage_unit"),
                      F.col("_l.usage_type").alias("usage_type"))


def dim_node_type(clusters: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Node types in use on clusters (driver or workers), keyed ``sk(node_type)``.

    Cores, memory and GPUs come from the optional node type catalogue feed
    (``node_type, core_count, memory_mb, gpu_count``); without it they are NULL, since the change
    log names node types but does not describe the hardware.
    """
    used = (clusters.select("workspace_id", "cluster_id",
                            F.explode(F.array("driver_node_type", "worker_node_type"))
                            .alias("node_type"))
            .where(F.col("node_type").isNotNull()))
    agg = used.groupBy("node_type").agg(
        F.countDistinct("workspace_id", "cluster_id").alias("cluster_count"),
        F.countDistinct("workspace_id").alias("workspace_count"))
    if catalogue is None:
        specs = agg.select("node_type", F.lit(None).cast("double").alias("core_count"),
                           F.lit(None).cast("bigint").alias("memory_mb"),
                           F.lit(None).cast("bigint").alias("gpu_count"))
    else:
        specs = (catalogue.groupBy("node_type")
                 .agg(F.max(F.struct(F.col("core_count").cast("double").alias("core_count"),
                                     F.col("memory_mb").cast("bigint").alias("memory_mb"),
                                     F.col("gpu_count").cast("bigint").alias("gpu_count")))
                      .alias("_s"))
                 .select("node_type", "_s.*"))
    return (agg.join(specs, "node_type", "left")
            .select(surrogate_key("node_type").alias("node_type_sk"), "node_type", "core_count",
                    "memory_mb", "gpu_count", "cluster_count", "workspace_count"))


def fct_billing_usage(usage: DataFrame, *kept: str) -> DataFrame:
    """One row per cleaned usage record with keys to compute, job, user and SKU, its hour and the
    seven allocation tags (``Unknown`` when absent). Not aggregated. ``kept`` columns, here and in the
    other facts, are taken over as they are."""
    meta = F.col("usage_metadata")
    run_as = F.coalesce("identity_metadata.run_as", "identity_metadata.owned_by",
                        "identity_metadata.created_by")
    return usage.select(
        surrogate_key("record_id", "workspace_id", ts_text("usage_start_time")).alias("usage_sk"),
        "record_id", "workspace_id",
        surrogate_key("workspace_id", F.lit("CLUSTER"),
                      F.coalesce(meta.getItem("cluster_id"), F.lit("unknown"))).alias("compute_sk"),
        surrogate_key("workspace_id", F.lit("JOB"),
                      F.coalesce(meta.getItem("job_id"), F.lit("unknown"))).alias("workflow_sk"),
        surrogate_key(run_as).alias("user_sk"),
        surrogate_key("sku_name", "cloud").alias("sku_sk"),
        F.date_trunc("hour", "usage_start_time").alias("usage_hour"),
        "usage_quantity",
        *[extract_tag("custom_tags", t).alias(t) for t in STANDARD_TAGS], *kept)


def fct_workflow_runs(runs: DataFrame, *kept: str) -> DataFrame:
    """One row per job run with run and workflow keys, run date, duration and success flag."""
    return runs.select(
        surrogate_key("workspace_id", F.lit("JOB"), "workflow_id", "run_id").alias("run_sk"),
        surrogate_key("workspace_id", F.lit("JOB"), "workflow_id").alias("workflow_sk"),
        "workspace_id", "run_id", F.col("start_date").alias("run_date"), "result_state",
        "duration_ms", success_flag("result_state").alias("success_rate"), *kept)


def success_flag(state: str, success_states=("SUCCEEDED",), failure_states=("FAILED",)):
    """1 for a success state, 0 for a failure state, NULL otherwise (other and open states)."""
    s = F.col(state)
    return (F.when(s.isin(*success_states), F.lit(1))
            .when(s.isin(*failure_states), F.lit(0))
            .cast("int"))


def fct_query_performance(queries: DataFrame, *kept: str) -> DataFrame:
    """One row per statement with keys to compute, user and job, read rates and cache ratio."""
    dur = F.col("total_duration_ms")
    secs = dur / F.lit(1000.0)

    def rate(c: str):
        return F.when((dur > 0) & F.col(c).isNotNull(), F.col(c) / secs)

    return queries.select(
        surrogate_key("workspace_id", "statement_id").alias("query_sk"),
        "workspace_id", "statement_id",
        surrogate_key("workspace_id", "compute_type", "compute_id").alias("compute_sk"),
        surrogate_key(F.coalesce("executed_by_user_id", "executed_by")).alias("user_sk"),
        surrogate_key("workspace_id", F.lit("JOB"),
                      F.coalesce(F.col("query_source.job_info.job_id"), F.lit("unknown")))
        .alias("workflow_sk"),
        "execution_status", "total_duration_ms",
        rate("read_bytes").cast("double").alias("bytes_per_sec"),
        rate("read_rows").cast("double").alias("rows_per_sec"),
        (F.col("read_io_cache_percent") / F.lit(100.0)).cast("double").alias("cache_hit_ratio"),
        *kept)


def fct_node_usage_hourly(samples: DataFrame, *kept: str) -> DataFrame:
    """Per instance and hour: CPU and memory means, network sums and the least free disk."""
    hour = F.date_trunc("hour", "start_time").alias("hour")
    least_disk = F.array_min(F.map_values("disk_free_bytes_per_mount_point"))
    return (samples.groupBy("workspace_id", "cluster_id", "instance_id", hour, *kept)
            .agg(F.avg("cpu_user_percent").alias("avg_cpu_user"),
                 F.avg("cpu_system_percent").alias("avg_cpu_system"),
                 F.avg("cpu_wait_percent").alias("avg_cpu_wait"),
                 F.avg("mem_used_percent").alias("avg_mem_used"),
                 F.avg("mem_swap_percent").alias("avg_mem_swap"),
                 F.sum("network_sent_bytes").alias("sent_bytes"),
                 F.sum("network_received_bytes").alias("received_bytes"),
                 F.min(least_disk).alias("min_disk_free_bytes"),
                 F.count(F.lit(1)).alias("sample_count")))
