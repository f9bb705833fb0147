"""Use of SQL warehouses over time: whom their cost falls to, and when they stood idle.

Statements, usage slots and states are intervals. They are cut at full hours, so that each (warehouse,
hour) is worked on by itself and a busy warehouse spreads over as many tasks as it has hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WAREHOUSE = ["workspace_id", "warehouse_id"]
HOUR_US = 3_600_000_000


def hourly_pieces(df: DataFrame, start: str, end: str) -> DataFrame:
    """Each interval [start, end) as one row for each hour that it touches: ``hour`` (hours since 1970),
    ``from_us`` and ``to_us`` (microseconds). Empty intervals have no piece."""
    begin, stop = F.unix_micros(start), F.unix_micros(end)
    whole = df.where(F.col(start) < F.col(end))
    hours = F.sequence(F.floor(begin / HOUR_US), F.floor((stop - 1) / HOUR_US))
    return whole.withColumn("hour", F.explode(hours)).withColumns({
        "from_us": F.greatest(begin, F.col("hour") * HOUR_US),
        "to_us": F.least(stop, (F.col("hour") + 1) * HOUR_US)})


def warehouse_statements(statements: DataFrame) -> DataFrame:
    """Finished statements that ran on SQL warehouses, with ``warehouse_id``."""
    return statements.where((F.col("compute_type") == "WAREHOUSE") & F.col("end_time").isNotNull()
                            ).withColumnRenamed("compute_id", "warehouse_id")


def split_warehouse_cost(priced: DataFrame, statements: DataFrame) -> DataFrame:
    """What each SQL warehouse cost, split among the users whose statements ran on it.

    Usage records of one warehouse and period form a slot. Its cost is split in proportion to the time by
    which each user's statements overlap it, parallel ones each counting in full. The cost of slots that
    nobody used has no user. A warehouse's rows add up to the cost of its usage records.
    """
    slot = [*WAREHOUSE, "usage_start_time", "usage_end_time"]
    slots = priced.withColumn("warehouse_id", F.col("usage_metadata")["warehouse_id"]).where(
        F.col("warehouse_id").isNotNull() & F.col("total_cost").isNotNull()).groupBy(*slot).agg(
        F.sum("total_cost").cast("double").alias("slot_cost"))
    user = F.coalesce("executed_by_user_id", "executed_by", F.lit("unknown"))
    ran = hourly_pieces(warehouse_statements(statements), "start_time", "end_time").select(
        *WAREHOUSE, "hour", user.alias("user_key"), F.col("from_us").alias("_from"),
        F.col("to_us").alias("_to"))
    overlap = F.least("to_us", "_to") - F.greatest("from_us", "_from")
    used = hourly_pieces(slots, "usage_start_time", "usage_end_time").join(
        ran, [*WAREHOUSE, "hour"]).withColumn("used_us", overlap).where("used_us > 0").groupBy(
        *slot, "user_key").agg(F.sum("used_us").alias("used_us"))
    # One slot has at most a row for each user, however many statements ran.
    part = F.col("used_us") / F.sum("used_us").over(Window.partitionBy(*slot))
    share = F.col("slot_cost") * F.coalesce("part", F.lit(1.0))
    return slots.join(used.withColumn("part", part), slot, "left").groupBy(*WAREHOUSE, "user_key").agg(
        F.expr("coalesce(sum(used_us), 0) div 1000").alias("used_ms"), F.sum(share).alias("total_cost"))


def _longest_stretch(pieces: Column) -> Column:
    """Length of the longest run of intervals each of which starts where the one before it ends."""
    none = F.struct(F.lit(0).cast("long").alias("best"), F.lit(0).cast("long").alias("since"),
                    F.lit(-1).cast("long").alias("until"))

    def extend(run: Column, piece: Column) -> Column:
        since = F.when(piece["from_us"] == run["until"], run["since"]).otherwise(piece["from_us"])
        return F.struct(F.greatest(run["best"], piece["to_us"] - since).alias("best"),
                        since.alias("since"), piece["to_us"].alias("until"))

    return F.aggregate(F.array_sort(pieces), none, extend, lambda run: run["best"])


def warehouse_idle_time(states: DataFrame, statements: DataFrame) -> DataFrame:
    """How long each SQL warehouse was up, and how much of that without a running statement.

    ``states`` are intervals as :func:`telemart.operators.sequences.warehouse_states` gives them. A
    warehouse is up while RUNNING, SCALED_UP or SCALED_DOWN. Within each hour, starts and ends are summed
    up in time order. Idle stretches that reach an hour's edge, two an hour at most, are then joined.
    """
    up = states.where(F.col("state").isin("RUNNING", "SCALED_UP", "SCALED_DOWN"))
    hour = [*WAREHOUSE, "hour"]

    def changes(df: DataFrame, start: str, end: str, ups: int, runs: int) -> DataFrame:
        ends = F.array(*[F.struct(F.col(at).alias("from_us"), F.lit(sign * ups).alias("ups"),
                                  F.lit(sign * runs).alias("runs"))
                         for at, sign in (("from_us", 1), ("to_us", -1))])
        return hourly_pieces(df, start, end).select(*hour, F.inline(ends))

    moments = changes(up, "since", "until", 1, 0).unionByName(
        changes(warehouse_statements(statements), "start_time", "end_time", 0, 1)).groupBy(
        *hour, "from_us").agg(F.sum("ups").alias("ups"), F.sum("runs").alias("runs")).where(
        "ups != 0 OR runs != 0")
    order = Window.partitionBy(*hour).orderBy("from_us")
    level = order.rowsBetween(Window.unboundedPreceding, 0)
    spans = moments.select(*hour, "from_us", F.lead("from_us").over(order).alias("to_us"),
                           F.sum("ups").over(level).alias("up"), F.sum("runs").over(level).alias("running")
                           ).where("up > 0").withColumn("length", F.col("to_us") - F.col("from_us"))
    idle = F.col("running") == 0
    at_edge = idle & ((F.col("from_us") % HOUR_US == 0) | (F.col("to_us") % HOUR_US == 0))
    hourly = spans.groupBy(*hour).agg(
        F.sum("length").alias("up_us"), F.sum(F.when(~idle, F.col("length"))).alias("busy_us"),
        F.max(F.when(idle, F.col("length"))).alias("longest_us"), F.max("running").alias("peak"),
        F.collect_list(F.when(at_edge, F.struct("from_us", "to_us"))).alias("edges"))
    found = hourly.groupBy(*WAREHOUSE).agg(
        F.sum("up_us").alias("up_us"), F.coalesce(F.sum("busy_us"), F.lit(0)).alias("busy_us"),
        F.greatest(F.max("longest_us"), _longest_stretch(F.flatten(F.collect_list("edges"))))
        .alias("longest_us"), F.max("peak").alias("peak_statements"))

    def ms(us: str) -> Column:
        return F.expr(f"coalesce({us}, 0) div 1000")

    return states.select(*WAREHOUSE).distinct().join(found, WAREHOUSE, "left").select(
        *WAREHOUSE, ms("up_us").alias("up_ms"), ms("busy_us").alias("busy_ms"),
        ms("up_us - busy_us").alias("idle_ms"), ms("longest_us").alias("longest_idle_ms"),
        F.coalesce("peak_statements", F.lit(0)).cast("long").alias("peak_statements"))
