"""Silver tables: one cleaned row per business key.

Every "latest version wins" rule is an aggregate (``max_by`` over an ordering struct) rather than a
window, so repeated deliveries collapse in the map-side partial aggregate before the shuffle and a
hot key never needs a whole group sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemart.operators.staging import struct_to_map


def _latest(df: DataFrame, keys: list[str], order: list[Column], values: list[str]) -> DataFrame:
    """One row per key: the values of the row greatest by ``order`` (NULLs lowest)."""
    payload = F.struct(*[F.col(f"`{c}`") for c in values])
    return (df.groupBy(*keys)
            .agg(F.max_by(payload, F.struct(*order)).alias("_v"))
            .select(*keys, "_v.*"))


def silver_billing_usage(usage: DataFrame) -> DataFrame:
    """One row per ``record_id``: the latest delivery (greatest ``ingestion_date``, then quantity).

    Values are kept as delivered (SKU text included). ``usage_metadata`` becomes a string map with
    every field name as a key. Retractions and restatements are records of their own.
    """
    meta_type = usage.schema["usage_metadata"].dataType
    others = [c for c in usage.columns if c != "record_id"]
    latest = _latest(usage, ["record_id"],
                     [F.col("ingestion_date"), F.col("usage_quantity"), F.col("usage_start_time"),
                      F.col("record_type"), F.col("usage_end_time")],
                     others)
    return latest.withColumn("usage_metadata", struct_to_map("usage_metadata", meta_type))


SILVER_USAGE_COLUMNS = ["record_id", "workspace_id", "sku_name", "cloud", "usage_start_time",
                        "usage_end_time", "usage_date", "usage_unit", "usage_quantity",
                        "record_type", "ingestion_date", "custom_tags", "usage_metadata"]


def silver_list_prices(prices: DataFrame) -> DataFrame:
    """One price per (SKU, cloud, start); ``list_price`` is ``pricing.default`` or 0.

    Conflicting rows of one key: the greater price wins, then the one with an end time.
    """
    p = prices.withColumn(
        "list_price", F.coalesce(F.col("pricing.default"), F.lit(0)).cast(T.DecimalType(18, 6)))
    return _latest(p, ["sku_name", "cloud", "price_start_time"],
                   [F.col("list_price"), F.col("price_end_time").isNotNull(),
                    F.col("price_end_time"), F.col("currency_code"), F.col("usage_unit")],
                   ["price_end_time", "currency_code", "usage_unit", "list_price"]) \
        .select("sku_name", "cloud", "price_start_time", "price_end_time", "currency_code",
                "usage_unit", "list_price")


def elapsed_ms(start: str, end: str) -> Column:
    """Whole milliseconds from ``start`` to ``end``: microsecond difference divided by 1000,
    truncated, as bigint."""
    return F.expr(f"(unix_micros(`{end}`) - unix_micros(`{start}`)) div 1000").cast("bigint")


def _collapse_periods(periods: DataFrame, keys: list[str], carried: list[str]) -> DataFrame:
    """Hourly periods of one run collapsed to the run: first start, last end (NULL while any
    period is open), final state from the latest period, duration in whole milliseconds. The
    run's descriptive columns (job, type, parent, ...) are also taken from the latest period, so
    a run whose periods disagree still resolves one way."""
    final = F.struct("result_state", "termination_code", "error_message", "retry_count",
                     *carried)
    agg = (periods.groupBy(*keys).agg(
        F.min("period_start_time").alias("start_time"),
        F.when(F.count("period_end_time") == F.count(F.lit(1)), F.max("period_end_time"))
        .alias("end_time"),
        F.max_by(final, F.struct("period_start_time", "period_end_time", "result_state",
                                 "termination_code", "error_message", "retry_count"))
        .alias("_final")))
    return (agg.select(*keys, "start_time", "end_time", "_final.*")
            .withColumn("duration_ms",
                        F.when(F.col("end_time").isNotNull(), elapsed_ms("start_time", "end_time")))
            .withColumn("start_date", F.to_date("start_time")))


def silver_workflow_runs(job_runs: DataFrame) -> DataFrame:
    """One row per (workspace, job run) from its hourly periods."""
    runs = _collapse_periods(job_runs, ["workspace_id", "job_run_id"],
                             ["job_id", "run_type", "parent_run_id"])
    return runs.select(
        "workspace_id", F.lit("JOB").alias("workflow_type"), F.col("job_id").alias("workflow_id"),
        F.col("job_run_id").alias("run_id"), "run_type", "parent_run_id", "start_time", "end_time",
        "result_state", "termination_code", "error_message", "retry_count", "duration_ms",
        "start_date")


def silver_flow_updates(updates: DataFrame) -> DataFrame:
    """One row per (workspace, flow update): the row sent last. Rows sent while the update was still
    going have no end and no result."""
    order = ["end_time", "result_state", "start_time", "pipeline_id", "trigger_type", "update_type",
             "performance_target"]
    return _latest(updates, ["workspace_id", "update_id"], [F.col(c) for c in order], order)


def silver_task_runs(task_runs: DataFrame) -> DataFrame:
    """One row per (workspace, task run) from its hourly periods."""
    runs = _collapse_periods(task_runs, ["workspace_id", "job_task_run_id"],
                             ["job_id", "job_run_id", "task_key", "depends_on_task_keys"])
    return runs.select(
        "workspace_id", "job_task_run_id", "job_id", "job_run_id", "task_key",
        "depends_on_task_keys", "start_time", "end_time", "result_state", "termination_code",
        "error_message", "retry_count", "duration_ms", "start_date")


def silver_query_history(queries: DataFrame) -> DataFrame:
    """One row per (workspace, statement): the latest snapshot (greatest ``update_time``; ties, a
    finished status before RUNNING, then the longer duration). Compute type and id come from the
    ``compute`` struct."""
    others = [c for c in queries.columns if c not in ("workspace_id", "statement_id")]
    latest = _latest(queries, ["workspace_id", "statement_id"],
                     [F.col("update_time"), F.col("execution_status") != F.lit("RUNNING"),
                      F.col("total_duration_ms"), F.col("end_time"), F.col("execution_status")],
                     others)
    return (latest
            .withColumn("compute_type", F.col("compute.type"))
            .withColumn("compute_id", F.when(F.col("compute.type") == F.lit("CLUSTER"),
                                             F.col("compute.cluster_id"))
                        .otherwise(F.col("compute.warehouse_id")))
            .withColumn("start_date", F.to_date("start_time")))


SILVER_QUERY_COLUMNS = ["workspace_id", "statement_id", "execution_status", "compute_type",
                        "compute_id", "executed_by", "executed_by_user_id", "statement_text",
                        "total_duration_ms", "execution_duration_ms", "read_rows", "read_bytes",
                        "start_time", "end_time", "update_time", "start_date"]


def silver_audit_log(audit: DataFrame) -> DataFrame:
    """One flat row per (workspace, event); rows sharing an event id are copies."""
    return (audit.dropDuplicates(["workspace_id", "event_id"])
            .select("workspace_id", "event_id", "event_time", "event_date", "service_name",
                    "action_name", "resource_type", "resource_id",
                    F.col("user_identity.user_id").alias("user_id"),
                    F.col("user_identity.email").alias("email"),
                    F.col("user_identity.service_principal_name").alias("service_principal_name"),
                    F.col("response.status_code").alias("status_code"),
                    F.col("response.error_message").alias("error_message"),
                    "source_ip_address"))


NODE_VALUE_COLUMNS = ["end_time", "driver", "cpu_user_percent", "cpu_system_percent",
                      "cpu_wait_percent", "mem_used_percent", "mem_swap_percent",
                      "network_sent_bytes", "network_received_bytes",
                      "disk_free_bytes_per_mount_point"]


def silver_node_usage(samples: DataFrame) -> DataFrame:
    """One sample per (workspace, cluster, instance, start minute); a re-sent sample resolves to
    the greatest reading by (user CPU, system CPU, memory, bytes sent), NULLs lowest."""
    keys = ["workspace_id", "cluster_id", "instance_id", "start_time"]
    latest = _latest(samples, keys,
                     [F.col("cpu_user_percent"), F.col("cpu_system_percent"),
                      F.col("mem_used_percent"), F.col("network_sent_bytes"),
                      F.col("cpu_wait_percent"), F.col("mem_swap_percent"),
                      F.col("network_received_bytes"), F.col("end_time")],
                     NODE_VALUE_COLUMNS)
    return latest.withColumn("start_date", F.to_date("start_time"))


def upsert(target: DataFrame, batch: DataFrame, keys: list[str], update_cols: list[str]
           ) -> DataFrame:
    """Keyed upsert: a matched row takes only ``update_cols`` from the batch (a NULL update
    sticks) and keeps every other column; batch-only rows are inserted; target-only rows stay."""
    b = batch.select(*keys, *[F.col(f"`{c}`").alias(f"_b_{c}") for c in batch.columns
                              if c not in keys], F.lit(True).alias("_in_b"))
    j = target.withColumn("_in_t", F.lit(True)).join(b, keys, "full_outer")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in update_cols:
            out.append(F.when(F.col("_in_b"), F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.when(F.col("_in_t"), F.col(c)).otherwise(F.col(f"_b_{c}")).alias(c))
    return j.select(*out)


def upsert_table(spark, path: str, batch: DataFrame, keys: list[str], update_cols: list[str],
                 partition_col: str) -> set:
    """Upsert a batch into a stored table partitioned by ``partition_col``, a date.

    The partitions that hold the batch's records are found by a scan of the key columns alone; they
    and those that new records go to are read, merged and replaced. So a daily batch does not rewrite
    the whole table, and a record whose date changes is found where it was. Returns the dates written.
    """
    from telemart.sources import sinks
    current = sinks.read_known(spark, path, batch.schema)
    batch = sinks.materialize(batch)
    stored = current.join(batch.select(*keys), keys, "left_semi").select(partition_col)
    days = {tuple(r) for r in stored.union(batch.select(partition_col)).distinct().collect()}
    if not days:
        return set()
    part = current.where(F.col(partition_col).isin([d for (d,) in days]))
    merged = upsert(part.select(*batch.columns), batch, keys, update_cols)
    sinks.replace_partitions(merged, path, [partition_col], days)
    return {day for (day,) in days}
