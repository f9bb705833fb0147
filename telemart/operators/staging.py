"""Staging: put sibling feeds into one shape so that history and gold code handles them alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemart.functions.keys import fingerprint


def live_rows(bronze: DataFrame) -> DataFrame:
    """Live bronze rows, flattened: not deleted, payload present; load time becomes
    ``processing_timestamp``."""
    return (bronze
            .where(~F.coalesce(F.col("is_deleted"), F.lit(True)) & F.col("raw_data").isNotNull())
            .select("raw_data.*", F.col("ingestion_timestamp").alias("processing_timestamp")))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column (maps compared as entry sets) kept once.

    ``DISTINCT`` rejects map columns, so rows are grouped on their canonical fingerprint; the
    aggregate is partial on the map side, so repeated copies collapse before the shuffle.
    """
    cols = df.columns
    return (df.withColumn("_fp", fingerprint(df))
            .groupBy("_fp")
            .agg(F.first(F.struct(*[F.col(f"`{c}`") for c in cols])).alias("_row"))
            .select("_row.*"))


def struct_to_map(col: Column | str, struct_type: T.StructType) -> Column:
    """A struct as a string map from each field name to its value; NULL values keep their keys."""
    c = F.col(col) if isinstance(col, str) else col
    pairs: list[Column] = []
    for f in struct_type.fields:
        pairs += [F.lit(f.name), c[f.name].cast("string")]
    return F.create_map(*pairs)


_COMPUTE_COLUMNS = [
    ("compute_type", "string"), ("compute_id", "string"), ("workspace_id", "string"),
    ("name", "string"), ("owner", "string"), ("size_label", "string"), ("worker_count", "bigint"),
    ("min_workers", "bigint"), ("max_workers", "bigint"), ("auto_stop_minutes", "bigint"),
    ("tags", "map<string,string>"), ("change_time", "timestamp"), ("delete_time", "timestamp"),
]


def stage_compute(clusters: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Clusters and warehouses change rows in one compute shape, each distinct source row once."""
    c = distinct_rows(clusters).select(
        F.lit("CLUSTER").alias("compute_type"), F.col("cluster_id").alias("compute_id"),
        "workspace_id", F.col("cluster_name").alias("name"), F.col("owned_by").alias("owner"),
        F.lit(None).cast("string").alias("size_label"), F.col("worker_count").cast("bigint"),
        F.col("min_autoscale_workers").cast("bigint").alias("min_workers"),
        F.col("max_autoscale_workers").cast("bigint").alias("max_workers"),
        F.col("auto_termination_minutes").cast("bigint").alias("auto_stop_minutes"),
        "tags", "change_time", "delete_time")
    w = distinct_rows(warehouses).select(
        F.lit("WAREHOUSE").alias("compute_type"), F.col("warehouse_id").alias("compute_id"),
        "workspace_id", F.col("warehouse_name").alias("name"),
        F.lit(None).cast("string").alias("owner"), F.col("warehouse_size").alias("size_label"),
        F.lit(None).cast("bigint").alias("worker_count"),
        F.col("min_clusters").cast("bigint").alias("min_workers"),
        F.col("max_clusters").cast("bigint").alias("max_workers"),
        F.col("auto_stop_minutes").cast("bigint"), "tags", "change_time", "delete_time")
    return c.unionByName(w).select(*[F.col(n).cast(t).alias(n) for n, t in _COMPUTE_COLUMNS])


def stage_workflows(jobs: DataFrame, flows: DataFrame) -> DataFrame:
    """Jobs and declarative flow change rows in one workflow shape, each distinct row once."""
    j = distinct_rows(jobs).select(
        F.lit("JOB").alias("workflow_type"), F.col("job_id").alias("workflow_id"), "workspace_id",
        "name", "description", "creator_id", "run_as",
        F.lit(None).cast("map<string,string>").alias("settings"), "tags",
        F.lit(None).cast("timestamp").alias("create_time"), "change_time", "delete_time")
    p = distinct_rows(flows).select(
        F.lit("PIPELINE").alias("workflow_type"), F.col("pipeline_id").alias("workflow_id"),
        "workspace_id", "name", "description", "creator_id", "run_as", "settings", "tags",
        "create_time", "change_time", "delete_time")
    return j.unionByName(p)


def stage_runs(job_runs: DataFrame, flow_updates: DataFrame | None = None) -> DataFrame:
    """Job runs and declarative flow update runs in one run shape (``run_type``, ``run_id``).

    Job runs carry termination code, parameters and parent; flow updates carry trigger, update
    type and performance target. Either side's columns are NULL on the other.
    """
    jr = job_runs.select(
        F.lit("JOB").alias("workflow_type"), F.col("workflow_id"), "workspace_id", "run_id",
        "run_type", "start_time", "end_time", "result_state", "termination_code",
        "parent_run_id", "error_message", "retry_count", "duration_ms", "start_date",
        F.lit(None).cast("string").alias("trigger_type"),
        F.lit(None).cast("string").alias("update_type"),
        F.lit(None).cast("string").alias("performance_target"))
    if flow_updates is None:
        return jr
    fu = flow_updates.select(
        F.lit("PIPELINE").alias("workflow_type"), F.col("pipeline_id").alias("workflow_id"),
        "workspace_id", F.col("update_id").alias("run_id"),
        F.lit("PIPELINE_UPDATE").alias("run_type"), "start_time", "end_time", "result_state",
        F.lit(None).cast("string").alias("termination_code"),
        F.lit(None).cast("string").alias("parent_run_id"),
        F.lit(None).cast("string").alias("error_message"),
        F.lit(None).cast("int").alias("retry_count"),
        F.expr("(unix_micros(end_time) - unix_micros(start_time)) div 1000").cast("bigint")
        .alias("duration_ms"),
        F.to_date("start_time").alias("start_date"),
        "trigger_type", "update_type", "performance_target")
    return jr.unionByName(fu)


def task_definitions(task_runs: DataFrame) -> DataFrame:
    """Job task definitions as seen in task run periods: each distinct (job, task key,
    dependency list) is one definition, changed at the first period that shows it."""
    return (task_runs.groupBy("workspace_id", "job_id", "task_key", "depends_on_task_keys")
            .agg(F.min("period_start_time").alias("change_time"))
            .select("workspace_id", "job_id", "task_key", "depends_on_task_keys", "change_time"))
