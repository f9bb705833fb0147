"""Events in time order: outages, slow runs, access after a denial, state intervals.

A job, resource or warehouse may hold a large share of all rows, so no operator here sorts such a key in
one task. Rows are cut into time slices; each slice is worked on by itself, and a small summary of every
slice carries over to the later ones.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemart.operators.silver import elapsed_ms
from telemart.session import work_dir

JOB = ["workspace_id", "workflow_id"]
#: Rows of one slice of one key, on average.
SLICE_ROWS = 100_000


def _kept(df: DataFrame) -> DataFrame:
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def with_slices(df: DataFrame, keys: list[str], time: str, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Adds ``slice``, numbers from 0 to ``last_slice`` that rise with time and part every key's rows
    evenly. Rows of one moment share a slice."""
    counted = df.groupBy(*keys).agg(
        F.count("*").alias("_rows"), F.percentile_approx(
            F.unix_micros(time), [i / 1000 for i in range(1, 1000)], 10_000).alias("_cuts"))
    every = F.greatest(F.lit(1), F.ceil(1000 * slice_rows / F.col("_rows"))).cast("int")
    cuts = counted.select(*keys, F.when(F.col("_rows") <= slice_rows, F.array().cast("array<bigint>"))
                          .otherwise(F.array_distinct(F.filter(
                              "_cuts", lambda x, i: (i + 1) % every == 0))).alias("_cuts"))
    return df.join(cuts, keys).withColumns({"slice": F.size(F.filter(
        "_cuts", lambda cut: cut < F.unix_micros(time))), "last_slice": F.size("_cuts")}).drop("_cuts")


def carried(df: DataFrame, keys: list[str], order: list[str], value: Column, name: str) -> DataFrame:
    """Adds ``name``: the last non-NULL ``value`` of the same key before each row of a sliced frame."""
    within = Window.partitionBy(*keys, "slice").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    marked = df.withColumn("_value", value)
    at = F.when(F.col("_value").isNotNull(), F.struct(*order))
    ends = marked.groupBy(*keys, "slice").agg(F.max_by("_value", at).alias("_last"))
    before = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select(*keys, "slice", F.last("_last", True).over(before).alias("_before"))
    return marked.withColumn("_own", F.last("_value", True).over(within)).join(
        starts, [*keys, "slice"]).withColumn(name, F.coalesce("_own", "_before")).drop(
        "_value", "_own", "_before")


def job_recovery_times(runs: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Each outage of a job: its failed runs from the first one to the next success, and the time to
    that success, NULL while there is none. Only runs that ended as SUCCEEDED or FAILED count, in order
    of their ends, then run ids.

    All failures after one success belong to one outage, so the success before a run names its outage.
    """
    ended = runs.where(F.col("end_time").isNotNull()
                       & F.col("result_state").isin("SUCCEEDED", "FAILED")).select(
        *JOB, "run_id", "end_time", "result_state")
    at = F.struct("end_time", "run_id")
    placed = carried(with_slices(ended, JOB, "end_time", slice_rows), JOB, ["end_time", "run_id"],
                     F.when(F.col("result_state") == "SUCCEEDED", at), "after")
    failed = placed.where(F.col("result_state") == "FAILED").groupBy(*JOB, "after").agg(
        F.count("*").alias("failed_runs"), F.min(at).alias("first"))
    recoveries = placed.where(F.col("result_state") == "SUCCEEDED").select(
        *[F.col(c).alias(f"_{c}") for c in [*JOB, "after"]], F.col("end_time").alias("recovered_at"))
    match = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*JOB, "after"]]
    return failed.join(recoveries, functools.reduce(operator.and_, match), "left").select(
        *JOB, F.col("first.run_id").alias("first_run_id"), "failed_runs",
        F.col("first.end_time").alias("failed_at"), "recovered_at").withColumn(
        "recovery_ms", elapsed_ms("failed_at", "recovered_at"))


def run_slowdowns(runs: DataFrame, n: int = 20, multiple: float = 2.0,
                  slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Successful runs whose duration exceeds ``multiple`` times the median of the job's ``n`` runs
    before. The median is the smallest value with at least half of the ``n`` at or below it; with fewer
    runs before there is none.

    A slice also gets the last ``n`` runs of each of the ``n`` slices before it, so it has all that its
    own runs need.
    """
    order = ["start_time", "run_id"]
    timed = with_slices(runs.where((F.col("result_state") == "SUCCEEDED")
                                   & F.col("duration_ms").isNotNull()).select(
        *JOB, *order, "duration_ms"), JOB, "start_time", slice_rows)
    latest = Window.partitionBy(*JOB, "slice").orderBy(*[F.desc(c) for c in order])
    tails = timed.where(F.col("slice") < F.col("last_slice")).withColumn(
        "_place", F.row_number().over(latest)).where(F.col("_place") <= n)
    lead_in = tails.select(*JOB, *order, "duration_ms", F.explode(F.sequence(
        F.col("slice") + 1, F.least(F.col("slice") + n, "last_slice"))).alias("slice"),
        "last_slice", F.lit(False).alias("own"))
    window = Window.partitionBy(*JOB, "slice").orderBy(*order).rowsBetween(-n, -1)
    before = F.sort_array(F.collect_list("duration_ms").over(window))
    found = timed.withColumn("own", F.lit(True)).unionByName(lead_in).withColumn("_before", before)
    baseline = F.when(F.size("_before") == n, F.col("_before")[(n + 1) // 2 - 1])
    return found.where("own").withColumn("baseline_ms", baseline).select(
        *JOB, "run_id", "duration_ms", "baseline_ms",
        F.coalesce(F.col("duration_ms") > multiple * F.col("baseline_ms"), F.lit(False))
        .alias("is_slow"))


def _next_after(asks: DataFrame, events: DataFrame, keys: list[str], since: str, name: str,
                slice_rows: int) -> DataFrame:
    """Adds ``name`` to ``asks``: the earliest ``event_time`` of the same keys strictly after ``since``.

    Both are put in one order, latest first, so an event is matched by the one that follows it and never
    paired with all others of a busy key.
    """
    times = events.groupBy(*keys, F.col("event_time").alias("_t")).agg(
        F.lit(0).alias("_ask"), F.lit(None).cast(asks.schema["_row"].dataType).alias("_row"))
    rows = asks.select(*keys, F.col(since).alias("_t"), F.lit(1).alias("_ask"), "_row")
    # An event at the very moment of an ask does not count: it comes after it in falling order.
    both = with_slices(times.select(*rows.columns).union(rows).where(F.col("_t").isNotNull()), keys,
                       "_t", slice_rows)
    turned = both.withColumn("slice", -F.col("slice")).withColumn(
        "_back", -F.unix_micros("_t")).withColumn("_last", 1 - F.col("_ask"))
    found = carried(turned, keys, ["_back", "_last", "_row"], F.when(F.col("_ask") == 0, F.col("_t")),
                    name)
    return asks.join(found.where("_ask = 1").select("_row", name), "_row", "left")


def access_after_denial(audit: DataFrame, identity: Column, within_hours: int = 24,
                        slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Denials (403) after which someone changed the resource's permissions and the same identity then
    reached it, all within ``within_hours``. ``self_granted`` tells whether it changed them itself."""
    resource = ["resource_type", "resource_id"]
    events = _kept(audit.withColumn("identity", identity).where(functools.reduce(
        operator.and_, [F.col(c).isNotNull() for c in ["identity", *resource]])).select(
        "workspace_id", "event_id", "identity", *resource, "event_time", "action_name", "status_code"))
    good = events.where(F.col("status_code") == 200)
    grants = good.where(F.col("action_name") == "updatePermissions")
    denied = events.where(F.col("status_code") == 403).select(
        F.struct("workspace_id", "event_id").alias("_row"), "identity", *resource,
        F.col("event_time").alias("denied_at"))
    granted = _next_after(denied, grants, resource, "denied_at", "granted_at", slice_rows)
    limit = F.col("denied_at") + F.expr(f"INTERVAL {within_hours} HOURS")
    granted = _kept(granted.where(F.col("granted_at") < limit))
    reached = _next_after(granted, good, ["identity", *resource], "granted_at", "accessed_at",
                          slice_rows).where(F.col("accessed_at") <= limit)
    own = grants.select("identity", *resource, F.col("event_time").alias("granted_at"),
                        F.lit(True).alias("_own")).distinct()
    return reached.join(own, ["identity", *resource, "granted_at"], "left").select(
        "_row.workspace_id", "_row.event_id", "identity", *resource, "denied_at", "granted_at",
        "accessed_at", F.coalesce("_own", F.lit(False)).alias("self_granted"))


def warehouse_states(events: DataFrame, as_of) -> DataFrame:
    """Intervals of each SQL warehouse in one state, from its change events up to ``as_of``.

    Repeated events count once. Of several events at one instant the last in the order of a warehouse's
    life counts: STARTING, RUNNING, SCALED_UP, SCALED_DOWN, STOPPING, STOPPED. A state lasts until the
    next event, the last one until ``as_of``; a stop that was never reported thus ends with the next
    start. Later events are left out.
    """
    end = F.lit(as_of).cast("timestamp")
    life = F.array(*map(F.lit, ("STARTING", "RUNNING", "SCALED_UP", "SCALED_DOWN", "STOPPING",
                                "STOPPED")))
    key = ["workspace_id", "warehouse_id"]
    changes = events.where(F.col("event_time") < end).groupBy(*key, "event_time").agg(F.max_by(
        "event_type", F.struct(F.array_position(life, F.col("event_type")), "event_type"))
        .alias("state"))
    # A warehouse changes its state far less often than it is used; its changes fit one task.
    following = F.lead("event_time").over(Window.partitionBy(*key).orderBy("event_time"))
    return changes.select(*key, "state", F.col("event_time").alias("since"),
                          F.coalesce(following, end).alias("until"))


def warehouse_uptime(events: DataFrame, as_of) -> DataFrame:
    """Time and number of intervals that each SQL warehouse spent in each state up to ``as_of``."""
    length = F.unix_micros("until") - F.unix_micros("since")
    return warehouse_states(events, as_of).groupBy("workspace_id", "warehouse_id", "state").agg(
        F.count("*").alias("intervals"), F.expr("sum(unix_micros(until) - unix_micros(since)) div 1000")
        .alias("state_ms"), (F.sum(length) / 3.6e9).alias("hours"))
