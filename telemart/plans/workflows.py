"""Workflow jobs: job and declarative flow history, run and task silver tables, run facts,
enrichment, metrics, dependency and lineage walks, and the workflow performance report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemart.operators import (enrich, gold, graph, history, metrics, reports, sequences,
                                staging)
from telemart.plans import common
from telemart.session import new_run_dir
from telemart.sources import sinks
from telemart.sources.tables import Raw


def stage_workflows(spark: SparkSession, root: str) -> DataFrame:
    """Job and declarative flow change rows in one workflow shape."""
    return common.staged_workflows(Raw(spark, root))


def workflow_history_build(spark: SparkSession, root: str, out_root: str | None = None
                           ) -> DataFrame:
    """Builds and stores the type-2 history of jobs and declarative flows."""
    folder = out_root or new_run_dir(spark, "silver")
    return sinks.store(common.workflow_history(Raw(spark, root)), f"{folder}/workflow_history")


def dim_workflow(spark: SparkSession, root: str) -> DataFrame:
    """Current workflow dimension."""
    return common.dim_workflow(Raw(spark, root))


def silver_workflow_runs(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """One cleaned row per job run, stored by start date; a rerun replaces the table."""
    runs = common.silver_runs(Raw(spark, root))
    return sinks.store(runs, f"{out_root or new_run_dir(spark, 'silver')}/workflow_runs",
                       ["start_date"]).select(*runs.columns)


def silver_task_runs(spark: SparkSession, root: str) -> DataFrame:
    """One cleaned row per task run."""
    return common.silver_tasks(Raw(spark, root))


def stage_runs(spark: SparkSession, root: str) -> DataFrame:
    """Job runs and, when that feed is present, flow update runs in one run shape."""
    raw = Raw(spark, root)
    return staging.stage_runs(common.silver_runs(raw), common.silver_flow_updates(raw))


def fct_workflow_runs(spark: SparkSession, root: str) -> DataFrame:
    """Run fact with keys, run date, duration and success indicator."""
    return gold.fct_workflow_runs(common.silver_runs(Raw(spark, root)))


def run_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Per run mean CPU and memory of its clusters during the run."""
    raw = Raw(spark, root)
    return enrich.run_utilization(common.silver_runs(raw), common.silver_usage(raw),
                                  common.silver_nodes(raw))


def run_cost(spark: SparkSession, root: str) -> DataFrame:
    """Per run units, units per hour and list cost."""
    raw = Raw(spark, root)
    return enrich.run_cost(common.silver_runs(raw), common.priced_usage(raw))


def run_io_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per run IO totals of its SQL statements."""
    return enrich.run_io_totals(common.silver_queries(Raw(spark, root)))


def run_metrics(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Per run throughput, efficiency, cost ratios, reliability and SLA, stored as columns of the
    silver runs."""
    raw = Raw(spark, root)
    runs = common.silver_runs(raw)
    usage = common.silver_usage(raw)
    priced = enrich.price_usage(usage, common.silver_prices(raw))
    found = metrics.run_metrics(runs, enrich.run_io_totals(common.silver_queries(raw)),
                                enrich.run_cost(runs, priced),
                                enrich.run_utilization(runs, usage, common.silver_nodes(raw)))
    return sinks.store(metrics.onto_runs(runs, found),
                       f"{out_root or new_run_dir(spark, 'silver')}/workflow_runs",
                       ["start_date"]).select(*found.columns)


def run_error_classification(spark: SparkSession, root: str) -> DataFrame:
    """Error category of failed runs and retry severity of every run."""
    return metrics.run_error_classification(common.silver_runs(Raw(spark, root)))


def task_run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per task run error category, severity, reliability and 30-minute SLA."""
    return metrics.task_run_metrics(common.silver_tasks(Raw(spark, root)))


def run_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample variance of duration per job and per task key."""
    raw = Raw(spark, root)
    return metrics.run_duration_stats(common.silver_runs(raw), common.silver_tasks(raw))


def task_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Per task run upstream and downstream counts and upstream wait."""
    return metrics.task_dependencies(common.silver_tasks(Raw(spark, root)))


def run_concurrency(spark: SparkSession, root: str) -> DataFrame:
    """Per run concurrent runs of its job, parent job and child count."""
    return metrics.run_concurrency(common.silver_runs(Raw(spark, root)))


def task_dependency_depth(spark: SparkSession, root: str) -> DataFrame:
    """Depth of each task in its run's dependency graph."""
    return graph.task_dependency_depth(common.silver_tasks(Raw(spark, root)))


def run_critical_path(spark: SparkSession, root: str) -> DataFrame:
    """The tasks that set each job run's length, and the slack of all others."""
    return graph.run_critical_path(common.silver_tasks(Raw(spark, root)))


def job_recovery_times(spark: SparkSession, root: str) -> DataFrame:
    """Each job's outages and how long it took to recover."""
    return sequences.job_recovery_times(common.silver_runs(Raw(spark, root)))


def run_slowdowns(spark: SparkSession, root: str, n: int = 20, multiple: float = 2.0) -> DataFrame:
    """Runs that took far longer than the job's runs before them."""
    return sequences.run_slowdowns(common.silver_runs(Raw(spark, root)), n, multiple)


def run_lineage_root(spark: SparkSession, root: str) -> DataFrame:
    """Root run and hop count by following parent links."""
    return graph.run_lineage_root(common.silver_runs(Raw(spark, root)))


def enrich_runs_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each run with its job definition and main cluster sizing valid at its start."""
    raw = Raw(spark, root)
    runs = common.silver_runs(raw).select("workspace_id", "run_id", "workflow_id", "start_time")
    wh = common.workflow_history(raw).where(F.col("workflow_type") == F.lit("JOB"))
    with_job = history.as_of_join(runs, wh, [("workspace_id", "workspace_id"),
                                             ("workflow_id", "workflow_id")], "start_time",
                                  ["name", "run_as", "tags"], prefix="_j_")
    primary = (enrich.bridge_workflow_compute(common.silver_usage(raw))
               .where("is_primary")
               .select("workspace_id", F.col("job_run_id").alias("run_id"), "cluster_id"))
    ch = common.compute_history(raw).where(F.col("compute_type") == F.lit("CLUSTER"))
    with_cluster = history.as_of_join(with_job.join(primary, ["workspace_id", "run_id"], "left"),
                                      ch, [("workspace_id", "workspace_id"),
                                           ("cluster_id", "compute_id")], "start_time",
                                      ["worker_count", "max_workers"], prefix="_c_")
    return with_cluster.select(
        "workspace_id", "run_id", F.col("_j_name").alias("job_name"),
        F.col("_j_run_as").alias("run_as"), F.col("_j_tags").alias("job_tags"), "cluster_id",
        F.col("_c_worker_count").alias("worker_count"),
        F.col("_c_max_workers").alias("max_workers"))


def workflow_performance_report(spark: SparkSession, root: str) -> DataFrame:
    """Per job success and SLA rates, mean duration and failures by category."""
    runs = common.silver_runs(Raw(spark, root))
    enriched = runs.select(
        "workspace_id", "workflow_id", "result_state", "duration_ms",
        metrics.error_category(F.col("result_state"), F.col("duration_ms"),
                               F.col("error_message"), metrics.RUN_LIMIT_MS)
        .alias("error_category"),
        metrics.sla_met(F.col("duration_ms"), metrics.RUN_LIMIT_MS).alias("sla_met"))
    return reports.workflow_performance_report(enriched)


# Reference SQL (DuckDB, raw tables as views) for the run queries whose result SQL states exactly.

SILVER_WORKFLOW_RUNS_SQL = """
WITH p AS (SELECT DISTINCT * EXCLUDE (job_parameters), to_json(job_parameters) AS jp FROM job_run_timeline),
last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY workspace_id, job_run_id
                  ORDER BY period_start_time DESC, period_end_time DESC NULLS LAST,
                           result_state DESC NULLS LAST, termination_code DESC NULLS LAST,
                           error_message DESC NULLS LAST, retry_count DESC NULLS LAST) AS rn FROM p)
  WHERE rn = 1),
agg AS (
  SELECT workspace_id, job_run_id, min(period_start_time) AS start_time,
         CASE WHEN count(period_end_time) = count(*) THEN max(period_end_time) END AS end_time
  FROM p GROUP BY 1, 2)
SELECT a.workspace_id, 'JOB' AS workflow_type, l.job_id AS workflow_id, a.job_run_id AS run_id,
       l.run_type, l.parent_run_id, a.start_time, a.end_time, l.result_state, l.termination_code,
       l.error_message, l.retry_count,
       CAST(trunc((epoch_us(a.end_time) - epoch_us(a.start_time)) / 1000) AS BIGINT) AS duration_ms,
       CAST(a.start_time AS DATE) AS start_date
FROM agg a JOIN last l USING (workspace_id, job_run_id)
"""

SILVER_TASK_RUNS_SQL = """
WITH p AS (SELECT DISTINCT * FROM job_task_run_timeline),
last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY workspace_id, job_task_run_id
                  ORDER BY period_start_time DESC, period_end_time DESC NULLS LAST,
                           result_state DESC NULLS LAST, termination_code DESC NULLS LAST,
                           error_message DESC NULLS LAST, retry_count DESC NULLS LAST) AS rn FROM p)
  WHERE rn = 1),
agg AS (
  SELECT workspace_id, job_task_run_id, min(period_start_time) AS start_time,
         CASE WHEN count(period_end_time) = count(*) THEN max(period_end_time) END AS end_time
  FROM p GROUP BY 1, 2)
SELECT a.workspace_id, a.job_task_run_id, l.job_id, l.job_run_id, l.task_key,
       l.depends_on_task_keys, a.start_time, a.end_time, l.result_state, l.termination_code,
       l.error_message, l.retry_count,
       CAST(trunc((epoch_us(a.end_time) - epoch_us(a.start_time)) / 1000) AS BIGINT) AS duration_ms,
       CAST(a.start_time AS DATE) AS start_date
FROM agg a JOIN last l USING (workspace_id, job_task_run_id)
"""

FCT_WORKFLOW_RUNS_SQL = """
SELECT sha256(workspace_id || '|JOB|' || workflow_id || '|' || run_id) AS run_sk,
       sha256(workspace_id || '|JOB|' || workflow_id) AS workflow_sk, workspace_id, run_id,
       start_date AS run_date, result_state, duration_ms,
       CAST(CASE result_state WHEN 'SUCCEEDED' THEN 1 WHEN 'FAILED' THEN 0 END AS INTEGER) AS success_rate
FROM (""" + SILVER_WORKFLOW_RUNS_SQL + """)
"""

RUN_ERROR_CLASSIFICATION_SQL = """
SELECT workspace_id, run_id, result_state, error_message,
  CASE WHEN result_state = 'FAILED' THEN
    CASE WHEN duration_ms > 3600000 THEN 'TIMEOUT'
         WHEN contains(error_message, 'memory') THEN 'MEMORY'
         WHEN contains(error_message, 'permission') THEN 'PERMISSION'
         WHEN contains(error_message, 'connection') THEN 'NETWORK' ELSE 'UNKNOWN' END END AS error_category,
  retry_count,
  CASE WHEN retry_count > 3 THEN 'HIGH' WHEN retry_count > 1 THEN 'MEDIUM'
       WHEN retry_count = 1 THEN 'LOW' ELSE 'NONE' END AS error_severity,
  CAST(3 AS INTEGER) AS max_retry_count
FROM (""" + SILVER_WORKFLOW_RUNS_SQL + """)
"""

TASK_RUN_METRICS_SQL = """
SELECT workspace_id, job_task_run_id, task_key,
  CASE WHEN result_state = 'FAILED' THEN
    CASE WHEN duration_ms > 1800000 THEN 'TIMEOUT'
         WHEN contains(error_message, 'memory') THEN 'MEMORY'
         WHEN contains(error_message, 'permission') THEN 'PERMISSION'
         WHEN contains(error_message, 'connection') THEN 'NETWORK' ELSE 'UNKNOWN' END END AS error_category,
  CASE WHEN retry_count > 3 THEN 'HIGH' WHEN retry_count > 1 THEN 'MEDIUM'
       WHEN retry_count = 1 THEN 'LOW' ELSE 'NONE' END AS error_severity,
  CAST(CASE result_state WHEN 'SUCCEEDED' THEN 1 WHEN 'FAILED' THEN 0 END AS INTEGER) AS success,
  CAST(CASE result_state WHEN 'SUCCEEDED' THEN 0 WHEN 'FAILED' THEN 1 END AS INTEGER) AS failure,
  CAST(CASE result_state WHEN 'SUCCEEDED' THEN 1 WHEN 'FAILED' THEN -2 END AS INTEGER) AS reliability_score,
  coalesce(duration_ms <= 1800000, false) AS sla_met
FROM (""" + SILVER_TASK_RUNS_SQL + """)
"""

RUN_DURATION_STATS_SQL = """
SELECT 'JOB' AS level, workspace_id, workflow_id, CAST(NULL AS VARCHAR) AS task_key,
       count(*) AS run_count, avg(duration_ms) AS mean_duration_ms,
       CASE WHEN count(*) >= 2 THEN var_samp(duration_ms) END AS var_duration_ms
FROM (""" + SILVER_WORKFLOW_RUNS_SQL + """) WHERE duration_ms IS NOT NULL GROUP BY 2, 3
UNION ALL
SELECT 'TASK', workspace_id, job_id, task_key, count(*), avg(duration_ms),
       CASE WHEN count(*) >= 2 THEN var_samp(duration_ms) END
FROM (""" + SILVER_TASK_RUNS_SQL + """) WHERE duration_ms IS NOT NULL GROUP BY 2, 3, 4
"""

RUN_CONCURRENCY_SQL = """
WITH r AS (""" + SILVER_WORKFLOW_RUNS_SQL + """)
SELECT a.workspace_id, a.run_id, a.workflow_id,
  (SELECT count(*) FROM r b WHERE b.workspace_id = a.workspace_id AND b.workflow_id = a.workflow_id
     AND b.run_id <> a.run_id AND b.start_time <= a.start_time
     AND (b.end_time IS NULL OR b.end_time > a.start_time)) AS concurrent_runs,
  a.parent_run_id,
  (SELECT max(p.workflow_id) FROM r p WHERE p.workspace_id = a.workspace_id AND p.run_id = a.parent_run_id)
    AS parent_workflow_id,
  (SELECT count(*) FROM r c WHERE c.workspace_id = a.workspace_id AND c.parent_run_id = a.run_id) AS child_count
FROM r a
"""
