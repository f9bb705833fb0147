"""Graph walks over run lineage and task dependencies, as iterated joins to a fixed point.

Each round is a distributed join and aggregate; the loop on the driver only tests whether the last
round changed anything. Lineage is cut with reliable checkpoints in the cluster's checkpoint folder
so that plans stay short and a lost executor recomputes one round, not the whole walk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemart.session import work_dir

CHECKPOINT_EVERY = 1


def _cut(df: DataFrame, spark: SparkSession, round_no: int) -> DataFrame:
    if round_no % CHECKPOINT_EVERY == 0:
        work_dir(spark)
        return df.checkpoint(eager=True)
    return df


def run_lineage_root(runs: DataFrame) -> DataFrame:
    """Per run: the root reached by following parent links while the parent is a known run of the
    same workspace, and the number of links followed. Runs on or leading into a cycle get NULL.

    Pointer jumping: every round each unresolved run jumps to its pointer's pointer, so a chain of
    length L resolves in about log2(L) rounds. A round that resolves nothing ends the walk; what
    is still unresolved then lies on or behind a cycle.
    """
    spark = runs.sparkSession
    nodes = _cut(runs.select("workspace_id", "run_id", "parent_run_id").dropDuplicates(
        ["workspace_id", "run_id"]), spark, 0)
    known = nodes.select("workspace_id", F.col("run_id").alias("parent_run_id"),
                         F.lit(True).alias("_parent_known"))
    state = (nodes.join(known, ["workspace_id", "parent_run_id"], "left")
             .select("workspace_id", "run_id",
                     F.when(F.col("_parent_known"), F.col("parent_run_id"))
                     .otherwise(F.col("run_id")).alias("ptr"),
                     F.when(F.col("_parent_known"), F.lit(1)).otherwise(F.lit(0))
                     .cast("long").alias("hops"),
                     F.coalesce(~F.col("_parent_known"), F.lit(True)).alias("done")))
    state = _cut(state, spark, 0)
    done_before = state.where("done").count()
    round_no = 0
    while True:
        round_no += 1
        nxt = state.select("workspace_id", F.col("run_id").alias("ptr"),
                           F.col("ptr").alias("_ptr2"), F.col("hops").alias("_hops2"),
                           F.col("done").alias("_done2"))
        todo = state.where(~F.col("done")).join(nxt, ["workspace_id", "ptr"], "left")
        advanced = todo.select("workspace_id", "run_id", F.col("_ptr2").alias("ptr"),
                               (F.col("hops") + F.col("_hops2")).alias("hops"),
                               F.col("_done2").alias("done"))
        state = _cut(state.where("done").unionByName(advanced), spark, round_no)
        done_now = state.where("done").count()
        if done_now == done_before:
            break
        done_before = done_now
    return state.select("workspace_id", "run_id",
                        F.when(F.col("done"), F.col("ptr")).alias("root_run_id"),
                        F.when(F.col("done"), F.col("hops")).cast("int").alias("hops"))


def task_dependency_depth(tasks: DataFrame) -> DataFrame:
    """Per (workspace, job run, task key): depth in the run's dependency graph (0 without
    upstream tasks, else 1 + the deepest upstream task), and the run's greatest depth.

    Edges come from ``depends_on_task_keys`` entries naming a task of the same run. Depths are
    assigned level by level: a task is resolved once all its upstream tasks are; tasks on or below
    a cycle are never resolved and get NULL.
    """
    spark = tasks.sparkSession
    run = ["workspace_id", "job_run_id"]
    nodes = tasks.select(*run, "task_key").distinct()
    raw_edges = (tasks.select(*run, F.col("task_key").alias("dst"),
                              F.explode("depends_on_task_keys").alias("src"))
                 .where(F.col("src").isNotNull()).distinct())
    nodes = _cut(nodes, spark, 0)
    edges = _cut(raw_edges.join(nodes.withColumnRenamed("task_key", "src"), run + ["src"],
                                "left_semi"), spark, 0)
    indeg = edges.groupBy(*run, F.col("dst").alias("task_key")).agg(
        F.count(F.lit(1)).alias("_need"))
    pending = _cut(nodes.join(indeg, run + ["task_key"], "left")
                   .select(*run, "task_key", F.coalesce("_need", F.lit(0)).alias("_need")),
                   spark, 0)
    resolved = pending.where(F.col("_need") == 0).select(*run, "task_key",
                                                          F.lit(0).alias("depth"))
    resolved = _cut(resolved, spark, 0)
    count_before = resolved.count()
    round_no = 0
    while True:
        round_no += 1
        up = (edges.join(resolved.withColumnRenamed("task_key", "src"), run + ["src"])
              .groupBy(*run, F.col("dst").alias("task_key"))
              .agg(F.count(F.lit(1)).alias("_have"), F.max("depth").alias("_max")))
        newly = (pending.where(F.col("_need") > 0)
                 .join(up, run + ["task_key"])
                 .where(F.col("_have") == F.col("_need"))
                 .join(resolved.select(*run, "task_key"), run + ["task_key"], "left_anti")
                 .select(*run, "task_key", (F.col("_max") + 1).alias("depth")))
        resolved = _cut(resolved.unionByName(newly), spark, round_no)
        count_now = resolved.count()
        if count_now == count_before:
            break
        count_before = count_now
    out = nodes.join(resolved, run + ["task_key"], "left")
    run_depth = out.groupBy(*run).agg(
        F.max("depth").alias("run_depth"), F.count_if(F.col("depth").isNull()).alias("_open"))
    return (out.join(run_depth, run)
            .select(*run, "task_key", F.col("depth").cast("int"),
                    F.col("run_depth").cast("int").alias("run_depth")))


def run_critical_path(tasks: DataFrame) -> DataFrame:
    """Per task of a job run: how long it took, the longest path of dependent tasks through it, the
    run's longest path, and the slack between the two; a task without slack is critical.

    The longest way up to a task and from it on are found together, level by level: a task is resolved
    once all its neighbours on that side are. Runs whose graph has a cycle get NULL.
    """
    spark, run = tasks.sparkSession, ["workspace_id", "job_run_id"]
    key = [*run, "onward", "task_key"]
    nodes = _cut(tasks.groupBy(*run, "task_key").agg(
        F.coalesce(F.max("duration_ms"), F.lit(0)).alias("task_ms")), spark, 0)
    needs = tasks.select(*run, "task_key", F.explode("depends_on_task_keys").alias("needs")).join(
        nodes.select(*run, F.col("task_key").alias("needs")), [*run, "needs"], "left_semi").distinct()
    edges = _cut(needs.select(*run, F.lit(False).alias("onward"), F.col("needs").alias("from_key"),
                              "task_key").union(needs.select(
        *run, F.lit(True), "task_key", "needs")), spark, 0)
    open_edges = edges.groupBy(*key).agg(F.count("*").alias("_need"))
    state = nodes.withColumn("onward", F.explode(F.array(F.lit(False), F.lit(True)))).join(
        open_edges, key, "left").select(*key, "task_ms", F.coalesce("_need", F.lit(0)).alias("_need"),
                                        F.lit(0).cast("long").alias("_longest"))
    state = _cut(state, spark, 0)
    done = None
    while True:
        # The tasks resolved last pass their path on to their neighbours.
        ready = state.where("_need = 0").select(*key, (F.col("_longest") + F.col("task_ms"))
                                                .alias("path_ms"))
        done = _cut(ready if done is None else done.unionByName(ready), spark, 0)
        passed = ready.withColumnRenamed("task_key", "from_key").join(
            edges, [*run, "onward", "from_key"]).groupBy(*key).agg(
            F.count("*").alias("_met"), F.max("path_ms").alias("_path"))
        waiting = state.where("_need > 0")
        after = _cut(waiting.join(passed, key, "left").select(
            *key, "task_ms", (F.col("_need") - F.coalesce("_met", F.lit(0))).alias("_need"),
            F.greatest("_longest", "_path").alias("_longest")), spark, 0)
        state = after
        if after.where("_need = 0").isEmpty():
            break
    paths = done.groupBy(*run, "task_key").agg(F.sum("path_ms").alias("_both"),
                                               F.count("*").alias("_sides"))
    found = nodes.join(paths, [*run, "task_key"], "left").withColumn(
        "path_ms", F.when(F.col("_sides") == 2, F.col("_both") - F.col("task_ms")))
    whole = found.groupBy(*run).agg(F.max("path_ms").alias("_longest"),
                                    F.count_if(F.col("path_ms").isNull()).alias("_cyclic"))
    clear = F.col("_cyclic") == 0
    return found.join(whole, run).select(
        *run, "task_key", "task_ms",
        F.when(clear, F.col("path_ms")).alias("path_ms"),
        F.when(clear, F.col("_longest")).alias("run_path_ms"),
        F.when(clear, F.col("_longest") - F.col("path_ms")).alias("slack_ms"),
        F.when(clear, F.col("_longest") == F.col("path_ms")).alias("is_critical"))
