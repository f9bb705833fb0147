"""Stored silver tables that are brought up to date from new bronze rows.

Each table has a cursor of its own for every feed it reads: the load time of the last bronze row it took
up. A run reads the bronze rows past the cursor, finds the keys that they touch, builds these keys anew
from all their bronze rows and puts them in place of the stored ones. Only partitions that hold such keys
are read and written. Usage records are merged instead: a later delivery changes quantity and metadata.
"""

from __future__ import annotations

import datetime as dt
import functools
import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemart.operators import cursors, enrich, history, metrics, silver, staging
from telemart.plans.common import in_parallel
from telemart.plans.ledger_store import LedgerStore
from telemart.sources import sinks
from telemart.sources.feeds import FEEDS, LOADED_AT, source_view

Views = dict[str, DataFrame]
#: Partition column of tables without a natural day, and the number of its values.
KEY_GROUP, KEY_GROUPS = "key_group", 16
#: When a stored run was last built from bronze.
PROCESSED_AT = "processed_at"


@dataclass(frozen=True)
class SilverTable:
    """How a silver table follows from its feeds."""
    name: str
    build: Callable[[Views], DataFrame]
    keys: tuple[str, ...]
    feeds: dict[str, dict[str, str]]   # feed -> {key column: its column in the feed}
    since: str                         # no source row that counts is older than this column's day
    partition: str = KEY_GROUP

    def frame(self, views: Views) -> DataFrame:
        df = self.build(views)
        if self.partition == KEY_GROUP:
            df = df.withColumn(KEY_GROUP, F.pmod(F.xxhash64(*self.keys), F.lit(KEY_GROUPS)).cast("int"))
        return df


def _one(feed: str, build: Callable[[DataFrame], DataFrame]) -> Callable[[Views], DataFrame]:
    return lambda views: build(views[feed])


def _runs(views: Views) -> DataFrame:
    return metrics.with_open_metrics(silver.silver_workflow_runs(views["job_run_timeline"])).withColumn(
        PROCESSED_AT, F.lit(None).cast("timestamp"))


def _compute(views: Views) -> DataFrame:
    return history.build_history(staging.stage_compute(views["clusters"], views["warehouses"]),
                                 history.COMPUTE_HISTORY)


def _workflows(views: Views) -> DataFrame:
    return history.build_history(staging.stage_workflows(views["jobs"], views["declarative_flows"]),
                                 history.WORKFLOW_HISTORY)


def _same(*columns: str, **others: str) -> dict[str, str]:
    return {c: c for c in columns} | others


USAGE = SilverTable("silver_billing_usage", _one("billing_usage", silver.silver_billing_usage),
                    ("record_id",), {"billing_usage": _same("record_id")}, "usage_date", "usage_date")
TABLES = (
    USAGE,
    SilverTable("silver_list_prices", _one("list_prices", silver.silver_list_prices),
                ("sku_name", "cloud", "price_start_time"),
                {"list_prices": _same("sku_name", "cloud", "price_start_time")}, "price_start_time"),
    SilverTable("silver_workflow_runs", _runs, ("workspace_id", "run_id"),
                {"job_run_timeline": _same("workspace_id", run_id="job_run_id")}, "start_date",
                "start_date"),
    SilverTable("silver_task_runs", _one("job_task_run_timeline", silver.silver_task_runs),
                ("workspace_id", "job_task_run_id"),
                {"job_task_run_timeline": _same("workspace_id", "job_task_run_id")}, "start_date",
                "start_date"),
    SilverTable("silver_query_history", _one("query_history", silver.silver_query_history),
                ("workspace_id", "statement_id"),
                {"query_history": _same("workspace_id", "statement_id")}, "start_date", "start_date"),
    SilverTable("silver_audit_log", _one("audit_log", silver.silver_audit_log),
                ("workspace_id", "event_id"), {"audit_log": _same("workspace_id", "event_id")},
                "event_time", "event_date"),
    SilverTable("silver_node_usage", _one("node_timeline", silver.silver_node_usage),
                ("workspace_id", "cluster_id", "instance_id", "start_time"),
                {"node_timeline": _same("workspace_id", "cluster_id", "instance_id", "start_time")},
                "start_date", "start_date"),
    SilverTable("compute_history_build", _compute, ("workspace_id", "compute_type", "compute_id"),
                {"clusters": _same("workspace_id", compute_id="cluster_id"),
                 "warehouses": _same("workspace_id", compute_id="warehouse_id")}, "valid_from"),
    SilverTable("workflow_history_build", _workflows, ("workspace_id", "workflow_type", "workflow_id"),
                {"jobs": _same("workspace_id", workflow_id="job_id"),
                 "declarative_flows": _same("workspace_id", workflow_id="pipeline_id")}, "valid_from"),
)
#: Columns that a later delivery of a usage record changes.
USAGE_UPDATES = ["usage_quantity", "usage_metadata"]


class SilverStore:
    """The silver tables under ``root``, fed from the bronze tables given by feed name.

    ``touched_days`` has the days whose rows the last :meth:`update_all` changed, by table; None stands
    for all days of a table that was built for the first time.
    """

    def __init__(self, spark: SparkSession, root: str, bronze: dict[str, DataFrame],
                 ledger: LedgerStore):
        self.spark, self.root, self.bronze, self.ledger = spark, root, bronze, ledger
        self.schemas = {t.name: t.frame(self._views(t)).schema for t in TABLES}
        self.touched_days: dict[str, set[dt.date] | None] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _stamped(self, rows: DataFrame, as_of) -> DataFrame:
        return rows.withColumn(PROCESSED_AT, F.lit(as_of).cast("timestamp")) if (
            PROCESSED_AT in rows.columns) else rows

    def read(self, name: str) -> DataFrame:
        """The stored table without the column that only groups its files."""
        return sinks.read_known(self.spark, self.path(name), self.schemas[name]).drop(KEY_GROUP)

    def _views(self, table: SilverTable, select: Callable[[str, DataFrame], DataFrame] | None = None
               ) -> Views:
        return {feed: source_view(select(feed, self.bronze[feed]) if select else self.bronze[feed],
                                  FEEDS[feed]) for feed in table.feeds}

    def update_all(self, as_of) -> dict[str, int]:
        """Brings every table up to date; returns their row counts."""
        def update(table: SilverTable) -> tuple[str, int]:
            self.touched_days[table.name] = self.update(table, as_of)
            return table.name, self.read(table.name).count()

        return dict(in_parallel(update, TABLES))

    def update(self, table: SilverTable, as_of) -> set[dt.date] | None:
        """Takes up the bronze rows past the table's cursors; returns the partition values that were
        written, None if the table is new."""
        known = {feed: self.ledger.cursor(f"bronze.{feed}", f"silver.{table.name}", LOADED_AT)
                 for feed in table.feeds}
        latest = {feed: self.bronze[feed].agg(F.max(LOADED_AT)).first()[0] for feed in table.feeds}
        exists = sinks.table_exists(self.spark, self.path(table.name))
        if exists and all(latest[f] is None or known[f] is not None and latest[f] <= known[f]
                          for f in table.feeds):
            return set()

        def upto(feed: str) -> Column:
            return F.lit(True) if latest[feed] is None else F.col(LOADED_AT) <= F.lit(latest[feed])

        def is_new(feed: str) -> Column:
            return upto(feed) if known[feed] is None else upto(feed) & (
                F.col(LOADED_AT) > F.lit(known[feed]))

        if not exists:
            rows = self._stamped(
                table.frame(self._views(table, lambda feed, df: df.where(upto(feed)))), as_of)
            sinks.overwrite(rows, self.path(table.name), [table.partition], reads_target=False)
            written = None
        else:
            new = {feed: self.bronze[feed].where(is_new(feed)) for feed in table.feeds}
            written = self._merge_usage(new) if table is USAGE else self._replace_keys(
                table, new, upto, as_of)
        self._advance(table, known, latest, as_of)
        return written

    def _advance(self, table: SilverTable, known: dict, latest: dict, as_of) -> None:
        rows = [self.spark.range(1).select(*cursors.ledger_row(
            f"bronze.{feed}", f"silver.{table.name}", LOADED_AT, F.lit(latest[feed]), "SUCCESS",
            F.lit(None), F.lit(None), F.lit(None), as_of))
            for feed in table.feeds if latest[feed] is not None and latest[feed] != known[feed]]
        if rows:
            self.ledger.append(functools.reduce(DataFrame.union, rows))

    def _merge_usage(self, new: dict[str, DataFrame]) -> set[dt.date]:
        batch = USAGE.frame({f: source_view(df, FEEDS[f]) for f, df in new.items()})
        return silver.upsert_table(self.spark, self.path(USAGE.name), batch, list(USAGE.keys),
                                   USAGE_UPDATES, USAGE.partition)

    def _replace_keys(self, table: SilverTable, new: dict[str, DataFrame], upto, as_of) -> set:
        keys, path = list(table.keys), self.path(table.name)
        views = {feed: source_view(df, FEEDS[feed]) for feed, df in new.items()}
        touched = sinks.materialize(table.frame(views).select(*keys).distinct())
        stored = sinks.read_known(self.spark, path, self.schemas[table.name])
        old, first = stored.join(touched, keys, "left_semi").agg(
            F.collect_set(table.partition), F.min(F.to_date(table.since))).first()
        firsts = [first, *(df.agg(F.min("load_date")).first()[0] for df in new.values())]
        since = min(day for day in firsts if day is not None)

        def of_touched(feed: str, df: DataFrame) -> DataFrame:
            """The feed's rows of the touched keys; days before any of them are not read."""
            names = {FEEDS[feed].renames.get(c, c): key for key, c in table.feeds[feed].items()}
            some = touched.select(*[F.col(key).alias(f"_{name}") for name, key in names.items()]
                                  ).distinct()
            match = [F.col(f"raw_data.{name}") == F.col(f"_{name}") for name in names]
            return df.where((F.col("load_date") >= F.lit(since)) & upto(feed)).join(
                some, functools.reduce(operator.and_, match), "left_semi")

        rebuilt = sinks.materialize(self._stamped(table.frame(self._views(table, of_touched)).join(
            touched, keys, "left_semi"), as_of).select(*self.schemas[table.name].names))
        values = set(old) | {v for (v,) in rebuilt.select(table.partition).distinct().collect()}
        kept = stored.where(F.col(table.partition).isin(list(values))).join(touched, keys, "left_anti")
        sinks.replace_partitions(kept.select(*rebuilt.columns).union(rebuilt), path,
                                 [table.partition], {(v,) for v in values})
        return values

    def update_run_metrics(self) -> dict[str, int]:
        """Recomputes the metrics of the stored runs that overlap a day on which runs, usage,
        statements, node samples or prices changed; the other runs keep theirs."""
        inputs = ("silver_workflow_runs", "silver_billing_usage", "silver_query_history",
                  "silver_node_usage")
        runs = self.read("silver_workflow_runs")
        days = [self.touched_days.get(name, set()) for name in inputs]
        prices = self.touched_days.get("silver_list_prices", set())
        if prices or None in (*days, prices):
            some = runs
        elif not any(days):
            return {"run_metrics": runs.count()}
        else:
            first, last = min(set().union(*days)), max(set().union(*days))
            some = runs.where((F.col("start_date") <= F.lit(last)) & (
                F.col("end_time").isNull() | (F.to_date("end_time") >= F.lit(first))))
        return {"run_metrics": recompute_metrics(self, some)}


def recompute_metrics(store: SilverStore, some: DataFrame) -> int:
    """Computes the metrics of some stored runs anew and writes the partitions that hold them. Returns
    the number of all stored runs."""
    name, keys = "silver_workflow_runs", ["workspace_id", "run_id"]
    runs, plain = store.read(name), some.drop(*metrics.METRICS)
    usage = store.read("silver_billing_usage")
    priced = enrich.price_usage(usage, store.read("silver_list_prices"))
    found = metrics.run_metrics(
        plain, enrich.run_io_totals(store.read("silver_query_history")),
        enrich.run_cost(plain, priced),
        enrich.run_utilization(plain, usage, store.read("silver_node_usage")))
    renewed = sinks.materialize(metrics.onto_runs(plain, found).select(*runs.columns))
    days = [day for (day,) in renewed.select("start_date").distinct().collect()]
    if days:
        kept = runs.where(F.col("start_date").isin(days)).join(renewed, keys, "left_anti")
        sinks.replace_partitions(kept.select(*runs.columns).union(renewed), store.path(name),
                                 ["start_date"])
    return store.read(name).count()


def recompute_recent_metrics(store: SilverStore, as_of, days: int = 1) -> DataFrame:
    """Computes the metrics of the runs that silver took up in the last ``days`` days anew; older rows
    stay untouched. Returns the stored runs with their metrics."""
    since = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {days} DAYS")
    runs = store.read("silver_workflow_runs")
    recompute_metrics(store, runs.where(F.col(PROCESSED_AT) > since))
    return store.read("silver_workflow_runs").select("workspace_id", "run_id", PROCESSED_AT,
                                                     *metrics.METRICS)
