"""Run and task metrics: throughput, efficiency, cost ratios, reliability, SLA, error category and
severity, duration statistics, dependencies and concurrency.

All ratio columns are row-local and NULL unless the divisor is positive and the inputs are present.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemart.operators.gold import success_flag

RUN_LIMIT_MS = 3_600_000
TASK_LIMIT_MS = 1_800_000
MAX_RETRY_COUNT = 3

# Error message fragments and their category, tested in this order (case-sensitive).
ERROR_PATTERNS = (("memory", "MEMORY"), ("permission", "PERMISSION"), ("connection", "NETWORK"))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(num.isNotNull() & den.isNotNull() & (den > 0),
                  num.cast("double") / den.cast("double"))


def error_category(state: Column, duration_ms: Column, message: Column, timeout_ms: int) -> Column:
    """FAILED runs only, first match wins: over the timeout TIMEOUT, then by message fragment,
    else UNKNOWN (a NULL message included)."""
    cat = F.when(duration_ms > timeout_ms, F.lit("TIMEOUT"))
    for fragment, name in ERROR_PATTERNS:
        cat = cat.when(message.contains(fragment), F.lit(name))
    cat = cat.otherwise(F.lit("UNKNOWN"))
    return F.when(state == F.lit("FAILED"), cat)


def error_severity(retries: Column) -> Column:
    """Retries above 3 HIGH, above 1 MEDIUM, exactly 1 LOW, else (NULL too) NONE."""
    return (F.when(retries > 3, F.lit("HIGH")).when(retries > 1, F.lit("MEDIUM"))
            .when(retries == 1, F.lit("LOW")).otherwise(F.lit("NONE")))


def sla_met(duration_ms: Column, limit_ms: int) -> Column:
    """Within the limit; a NULL duration (still running) is not met."""
    return F.coalesce(duration_ms <= limit_ms, F.lit(False))


def reliability(df: DataFrame, state: str = "result_state", success_states=("SUCCEEDED",),
                failure_states=("FAILED",)) -> DataFrame:
    """``success`` and ``failure`` as 1/0 (NULL for other states), score = success − 2 × failure."""
    out = df.withColumns({
        "success": success_flag(state, success_states, failure_states),
        "failure": success_flag(state, failure_states, success_states),
    })
    return out.withColumn("reliability_score",
                          (F.col("success") - F.lit(2) * F.col("failure")).cast("int"))


#: The columns that :func:`run_metrics` adds to a run.
METRICS = {"records_per_sec": "double", "mb_per_sec": "double", "execution_efficiency": "double",
           "resource_efficiency": "double", "cost_per_hour": "double", "cost_per_record": "double",
           "records_per_cost": "double", "success": "int", "failure": "int",
           "reliability_score": "int", "sla_met": "boolean"}


def with_open_metrics(runs: DataFrame) -> DataFrame:
    """The runs with metric columns that are still to be computed."""
    return runs.select("*", *[F.lit(None).cast(kind).alias(c) for c, kind in METRICS.items()])


def onto_runs(runs: DataFrame, found: DataFrame) -> DataFrame:
    """The runs with their metrics as further columns; earlier values of these are replaced."""
    keys = ["workspace_id", "run_id"]
    kept = [c for c in runs.columns if c not in found.columns or c in keys]
    return runs.select(*kept).join(found, keys, "left")


def run_error_classification(runs: DataFrame, timeout_ms: int = RUN_LIMIT_MS) -> DataFrame:
    return runs.select(
        "workspace_id", "run_id", "result_state", "error_message",
        error_category(F.col("result_state"), F.col("duration_ms"), F.col("error_message"),
                       timeout_ms).alias("error_category"),
        "retry_count", error_severity(F.col("retry_count")).alias("error_severity"),
        F.lit(MAX_RETRY_COUNT).cast("int").alias("max_retry_count"))


def run_metrics(runs: DataFrame, io: DataFrame, cost: DataFrame, util: DataFrame,
                sla_ms: int = RUN_LIMIT_MS) -> DataFrame:
    """Per run: throughput, execution and resource efficiency, cost ratios, reliability, SLA.

    ``io``, ``cost`` and ``util`` are one row per (workspace, run), so the joins keep the run
    count.
    """
    keys = ["workspace_id", "run_id"]
    j = (runs.select(*keys, "result_state", "duration_ms")
         .join(io.select(*keys, F.col("read_rows").alias("_records"),
                         F.col("read_bytes").alias("_bytes"),
                         F.col("execution_duration_ms").alias("_exec_ms")), keys, "left")
         .join(cost.select(*keys, F.col("cost").alias("_cost")), keys, "left")
         .join(util.select(*keys, "avg_cpu_percent", "avg_mem_percent"), keys, "left"))
    d = F.col("duration_ms")
    secs = d / F.lit(1000.0)
    out = j.select(
        *keys, "result_state",
        _ratio(F.col("_records"), secs).alias("records_per_sec"),
        _ratio(F.col("_bytes") / F.lit(1_048_576.0), secs).alias("mb_per_sec"),
        _ratio(F.lit(100.0) * F.col("_exec_ms"), d).alias("execution_efficiency"),
        ((F.col("avg_cpu_percent") + F.col("avg_mem_percent")) / F.lit(2.0))
        .alias("resource_efficiency"),
        _ratio(F.col("_cost"), d / F.lit(3_600_000.0)).alias("cost_per_hour"),
        _ratio(F.col("_cost"), F.col("_records")).alias("cost_per_record"),
        _ratio(F.col("_records"), F.col("_cost")).alias("records_per_cost"),
        sla_met(d, sla_ms).alias("sla_met"))
    return reliability(out).select(
        *keys, "records_per_sec", "mb_per_sec", "execution_efficiency", "resource_efficiency",
        "cost_per_hour", "cost_per_record", "records_per_cost", "success", "failure",
        "reliability_score", "sla_met")


def task_run_metrics(tasks: DataFrame, limit_ms: int = TASK_LIMIT_MS) -> DataFrame:
    """Per task run: error category and severity, reliability and SLA, with one limit for both
    the timeout and the SLA."""
    out = tasks.select(
        "workspace_id", "job_task_run_id", "task_key", "result_state",
        error_category(F.col("result_state"), F.col("duration_ms"), F.col("error_message"),
                       limit_ms).alias("error_category"),
        error_severity(F.col("retry_count")).alias("error_severity"),
        sla_met(F.col("duration_ms"), limit_ms).alias("sla_met"))
    return reliability(out).select(
        "workspace_id", "job_task_run_id", "task_key", "error_category", "error_severity",
        "success", "failure", "reliability_score", "sla_met")


def run_duration_stats(runs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Mean and sample variance of duration per job and per (job, task key)."""
    def stats():
        return [F.count(F.lit(1)).alias("run_count"),
                F.avg("duration_ms").alias("mean_duration_ms"),
                F.var_samp("duration_ms").alias("var_duration_ms")]
    jobs = (runs.where(F.col("duration_ms").isNotNull())
            .groupBy("workspace_id", "workflow_id").agg(*stats())
            .select(F.lit("JOB").alias("level"), "workspace_id", "workflow_id",
                    F.lit(None).cast("string").alias("task_key"), "run_count",
                    "mean_duration_ms", "var_duration_ms"))
    per_task = (tasks.where(F.col("duration_ms").isNotNull())
                .groupBy("workspace_id", F.col("job_id").alias("workflow_id"), "task_key")
                .agg(*stats())
                .select(F.lit("TASK").alias("level"), "workspace_id", "workflow_id", "task_key",
                        "run_count", "mean_duration_ms", "var_duration_ms"))
    out = jobs.unionByName(per_task)
    return out.withColumn("var_duration_ms",
                          F.when(F.col("run_count") >= 2, F.col("var_duration_ms")))


def task_dependencies(tasks: DataFrame) -> DataFrame:
    """Per task run: distinct upstream keys, distinct downstream tasks in the same job run, and
    the wait from the latest upstream end to its start (floored at 0)."""
    run = ["workspace_id", "job_run_id"]
    deps = (tasks.select(*run, "job_task_run_id", "task_key", "start_time",
                         F.explode(F.array_distinct("depends_on_task_keys")).alias("dep"))
            .where(F.col("dep").isNotNull()))
    downstream = (deps.select(*run, F.col("dep").alias("task_key"),
                              F.col("task_key").alias("_down"))
                  .groupBy(*run, "task_key").agg(F.countDistinct("_down").alias("downstream_count")))
    ends = (tasks.where(F.col("end_time").isNotNull())
            .groupBy(*run, F.col("task_key").alias("dep"))
            .agg(F.max("end_time").alias("_end")))
    wait = (deps.join(ends, run + ["dep"])
            .groupBy("workspace_id", "job_task_run_id")
            .agg(F.max("_end").alias("_latest_up"), F.first("start_time").alias("_start")))
    wait_ms = F.greatest(F.lit(0).cast("bigint"),
                         F.expr("(unix_micros(_start) - unix_micros(_latest_up)) div 1000"))
    out = (tasks.select("workspace_id", "job_task_run_id", "job_run_id", "task_key",
                        F.coalesce(F.size(F.array_distinct(F.array_compact("depends_on_task_keys"))),
                                   F.lit(0)).alias("upstream_count"))
           .withColumn("upstream_count", F.greatest("upstream_count", F.lit(0)).cast("int"))
           .join(downstream, run + ["task_key"], "left")
           .join(wait.select("workspace_id", "job_task_run_id", wait_ms.alias("wait_ms")),
                 ["workspace_id", "job_task_run_id"], "left"))
    return out.select("workspace_id", "job_task_run_id", "job_run_id", "task_key",
                      "upstream_count",
                      F.coalesce("downstream_count", F.lit(0)).cast("int").alias("downstream_count"),
                      F.col("wait_ms").cast("bigint"))


def run_concurrency(runs: DataFrame) -> DataFrame:
    """Per run: other runs of the same job active at its start (start <= t and no end or end > t),
    its parent's job and its number of child runs.

    Counting uses +1/−1 start and end events with a running sum per job, an O(n log n) sort
    rather than a self-join that grows with the square of a busy job's runs.
    """
    key = ["workspace_id", "workflow_id"]
    starts = runs.select(*key, F.col("start_time").alias("t"), F.lit(1).alias("s"),
                         F.lit(0).alias("e"))
    ends = (runs.where(F.col("end_time").isNotNull())
            .select(*key, F.col("end_time").alias("t"), F.lit(0).alias("s"), F.lit(1).alias("e")))
    w = Window.partitionBy(*key).orderBy("t").rangeBetween(Window.unboundedPreceding, 0)
    counts = (starts.unionByName(ends)
              .groupBy(*key, "t").agg(F.sum("s").alias("s"), F.sum("e").alias("e"))
              .select(*key, "t", F.sum("s").over(w).alias("_starts"),
                      F.sum("e").over(w).alias("_ends")))
    self_active = (F.col("end_time").isNull() | (F.col("end_time") > F.col("start_time"))).cast("int")
    active = (runs.join(counts.withColumnRenamed("t", "start_time"), key + ["start_time"], "left")
              .withColumn("concurrent_runs",
                          (F.col("_starts") - F.col("_ends") - self_active).cast("bigint")))
    parents = runs.select("workspace_id", F.col("run_id").alias("parent_run_id"),
                          F.col("workflow_id").alias("parent_workflow_id"))
    children = (runs.where(F.col("parent_run_id").isNotNull())
                .groupBy("workspace_id", F.col("parent_run_id").alias("run_id"))
                .agg(F.count(F.lit(1)).alias("child_count")))
    return (active.join(parents, ["workspace_id", "parent_run_id"], "left")
            .join(children, ["workspace_id", "run_id"], "left")
            .select("workspace_id", "run_id", "workflow_id", "concurrent_runs", "parent_run_id",
                    "parent_workflow_id",
                    F.coalesce("child_count", F.lit(0)).cast("bigint").alias("child_count")))
