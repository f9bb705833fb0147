"""Type-2 history of compute and workflow entities.

A version opens when a change row's tracked attributes differ from the version in force and is
closed by the next version's start. Rows of one key at one instant are first resolved to a single
row (an aggregate, partial on the map side), then each key's rows are ordered once in a window.

Late changes are merged by rebuilding only the keys the batch touches, from the stored change log
plus the batch, so an old change can split the interval it falls in and a repeated batch changes
nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemart.functions.keys import canonical, surrogate_key


@dataclass(frozen=True)
class HistorySpec:
    """What identifies an entity, what a change is, and how same-instant conflicts resolve."""
    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    tie_order: tuple[str, ...]
    output: tuple[str, ...]
    sk_name: str
    change_col: str = "change_time"


COMPUTE_HISTORY = HistorySpec(
    keys=("workspace_id", "compute_type", "compute_id"),
    tracked=("name", "owner", "size_label", "worker_count", "min_workers", "max_workers",
             "auto_stop_minutes", "tags", "delete_time"),
    tie_order=("name", "size_label", "worker_count", "max_workers"),
    output=("name", "owner", "size_label", "worker_count", "max_workers", "tags", "delete_time"),
    sk_name="compute_sk",
)

WORKFLOW_HISTORY = HistorySpec(
    keys=("workspace_id", "workflow_type", "workflow_id"),
    tracked=("name", "description", "creator_id", "run_as", "settings", "tags", "create_time",
             "delete_time"),
    tie_order=("name", "description"),
    output=("name", "description", "creator_id", "run_as", "settings", "tags", "delete_time"),
    sk_name="workflow_sk",
)


def _attribute_hash(df: DataFrame, cols: tuple[str, ...]) -> F.Column:
    fields = {f.name: f.dataType for f in df.schema.fields}
    enc = F.struct(*[canonical(F.col(c), fields[c]).alias(c) for c in cols])
    return F.sha2(F.to_json(enc), 256)


def build_history(staged: DataFrame, spec: HistorySpec) -> DataFrame:
    """Versions from change rows: ``valid_from``/``valid_to`` half-open, one current per key."""
    keys = list(spec.keys)
    ts = spec.change_col
    hashed = staged.withColumn("_h", _attribute_hash(staged, spec.tracked))
    # One row per key and instant: the greatest by the tie order (NULLs lowest), then by hash.
    per_instant = (hashed.groupBy(*keys, ts)
                   .agg(F.max_by(F.struct(*[F.col(c) for c in spec.tracked], F.col("_h")),
                                 F.struct(*[F.col(c) for c in spec.tie_order], F.col("_h")))
                        .alias("_v"))
                   .select(*keys, ts, "_v.*"))
    w = Window.partitionBy(*keys).orderBy(ts)
    opened = (per_instant
              .withColumn("_prev", F.lag("_h").over(w))
              .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("_h"))))
    versions = (opened
                .withColumn("valid_from", F.col(ts))
                .withColumn("valid_to", F.lead(ts).over(w))
                .withColumn("is_current", F.col("valid_to").isNull()))
    return versions.select(
        surrogate_key(*keys).alias(spec.sk_name), *keys, *spec.output,
        "valid_from", "valid_to", "is_current")


def merge_history(history: DataFrame, change_log: DataFrame, batch: DataFrame,
                  spec: HistorySpec) -> DataFrame:
    """History after a batch of (possibly late or repeated) change rows.

    ``change_log`` holds the change rows already loaded. Keys the batch touches are rebuilt from
    their logged rows plus the batch; every other key keeps its versions unchanged.
    """
    keys = list(spec.keys)
    touched = batch.select(*keys).distinct()
    rows = change_log.join(touched, keys, "left_semi").unionByName(batch)
    rebuilt = build_history(rows, spec)
    kept = history.join(touched, keys, "left_anti")
    return kept.unionByName(rebuilt)


def current_versions(history: DataFrame) -> DataFrame:
    """The version in force of every key (deleted entities included)."""
    return history.where(F.col("valid_to").isNull()).drop("valid_to", "is_current")


def as_of_join(facts: DataFrame, history: DataFrame, keys: list[tuple[str, str]], ts: str,
               columns: list[str], prefix: str = "") -> DataFrame:
    """Attach the history version valid at each fact's time: ``valid_from <= ts < valid_to``.

    ``keys`` pairs fact columns with history columns. The equality keys partition the join, the
    time range is a residual on the few versions per key, so each fact row matches at most once.
    Facts keep their row count (left join).
    """
    h = history.select(*[F.col(hc).alias(f"_hk{i}") for i, (_, hc) in enumerate(keys)],
                       F.col("valid_from").alias("_vf"), F.col("valid_to").alias("_vt"),
                       *[F.col(c).alias(prefix + c) for c in columns])
    cond = [F.col(fc) == F.col(f"_hk{i}") for i, (fc, _) in enumerate(keys)]
    cond.append(F.col("_vf") <= F.col(ts))
    cond.append(F.col("_vt").isNull() | (F.col(ts) < F.col("_vt")))
    joined = facts.join(h, on=cond, how="left")
    return joined.drop(*[f"_hk{i}" for i in range(len(keys))], "_vf", "_vt")


class HistoryStore:
    """A stored type-2 history and the change log it is built from (both Parquet tables).

    ``load`` merges a batch of staged change rows: keys it touches are rebuilt from their logged
    rows plus the batch; the batch rows not yet logged are appended to the log. Loading the same
    batch again changes nothing.
    """

    def __init__(self, spark, root: str, spec: HistorySpec):
        self.spark = spark
        self.spec = spec
        self.history_path = f"{root}/history"
        self.log_path = f"{root}/change_log"

    def read(self) -> DataFrame:
        from telemart.sources import sinks
        spec = self.spec
        return sinks.read_evolving(self.spark, self.history_path).select(
            spec.sk_name, *spec.keys, *spec.output, "valid_from", "valid_to", "is_current")

    def read_log(self) -> DataFrame:
        from telemart.sources import sinks
        return sinks.read_evolving(self.spark, self.log_path).drop("_fp")

    def load(self, batch: DataFrame) -> None:
        from telemart.functions.keys import fingerprint
        from telemart.sources import sinks
        batch = batch.withColumn("_fp", fingerprint(batch))
        if not sinks.table_exists(self.spark, self.history_path):
            sinks.overwrite(batch.dropDuplicates(["_fp"]), self.log_path)
            sinks.overwrite(build_history(self.read_log(), self.spec), self.history_path)
            return
        logged = sinks.read_evolving(self.spark, self.log_path)
        new_rows = batch.dropDuplicates(["_fp"]).join(logged.select("_fp"), "_fp", "left_anti")
        merged = merge_history(self.read(), self.read_log(), batch.drop("_fp"), self.spec)
        sinks.overwrite(merged, self.history_path)
        sinks.append(new_rows.select(*logged.columns), self.log_path)
