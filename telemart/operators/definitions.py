"""Job runs against the task definitions that were in force when they started."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

JOB = ["workspace_id", "job_id"]
RUN = [*JOB, "job_run_id"]


def as_set(keys: Column) -> Column:
    """A list of task keys as a set: sorted, each once, without NULLs; NULL is the empty set."""
    return F.sort_array(F.array_distinct(F.array_compact(
        F.coalesce(keys, F.array().cast("array<string>")))))


def united(keys: str) -> Column:
    """The union of all lists of task keys in a group. Equal lists are kept once."""
    return as_set(F.flatten(F.collect_set(as_set(F.col(keys)))))


def run_definition_drift(runs: DataFrame, task_runs: DataFrame, log: DataFrame) -> DataFrame:
    """Tasks in which a job run differs from its job's definition at the run's start.

    ``log`` has a row for each change of a task: workspace_id, job_id, task_key, change_time, deleted and
    depends_on. ``difference`` is NOT_RUN for a task that was only defined, NOT_DEFINED for one that was
    only run, and DEPENDENCIES for one with other dependencies. Runs still open and jobs without a log are
    left out.
    """
    task = [*JOB, "task_key"]
    versions = log.groupBy(*task, "change_time").agg(
        F.max("deleted").alias("deleted"), united("depends_on").alias("defined"))
    versions = versions.withColumn("until", F.lead("change_time").over(
        Window.partitionBy(*task).orderBy("change_time"))).where(~F.col("deleted"))
    closed = runs.groupBy(*RUN).agg(
        F.min("period_start_time").alias("started"),
        F.count_if(F.col("period_end_time").isNull()).alias("open")).where("open = 0").join(
        log.select(*JOB).distinct(), JOB, "left_semi")
    in_force = (F.col("change_time") <= F.col("started")) & (
        F.col("until").isNull() | (F.col("started") < F.col("until")))
    expected = closed.join(versions, JOB).where(in_force).select(*RUN, "task_key", "defined")
    actual = task_runs.groupBy(*RUN, "task_key").agg(united("depends_on_task_keys").alias("ran")).join(
        closed.select(*RUN), RUN, "left_semi")
    difference = F.when(F.col("ran").isNull(), "NOT_RUN").when(
        F.col("defined").isNull(), "NOT_DEFINED").when(F.col("ran") != F.col("defined"), "DEPENDENCIES")
    return expected.join(actual, [*RUN, "task_key"], "full").withColumn("difference", difference).where(
        F.col("difference").isNotNull()).select(
        *JOB, F.col("job_run_id").alias("run_id"), "task_key", "difference")
