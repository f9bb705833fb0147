"""Bronze loads of single feeds.

Each appends a feed's new rows to its bronze table, advances the feed's cursor in the load ledger and
returns the rows. Tables and ledger lie under ``out_root``; without one, a fresh folder is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemart.operators.staging import task_definitions
from telemart.plans.common import PERIOD_END
from telemart.plans.jobs import ingest_feed
from telemart.plans.ledger_store import LedgerStore
from telemart.session import ensure_utc, new_run_dir
from telemart.sources import sinks
from telemart.sources.feeds import FEEDS, LOADED_AT, OPTIONAL_FEEDS, FeedSpec, select_new
from telemart.sources.tables import Raw


def load_source(spark: SparkSession, source: DataFrame, spec: FeedSpec, cursor=None,
                as_of=PERIOD_END, out_root: str | None = None, lookback_days: int = 0) -> DataFrame:
    """Load the rows past ``cursor`` (none: the ledger's, or everything) and return the rows that were
    appended. With a look-back, late rows up to so many days behind the cursor are loaded too. A
    failed load is in the ledger and raises."""
    ensure_utc(spark)
    out_root = out_root or new_run_dir(spark, spec.name)
    ledger = LedgerStore(spark, f"{out_root}/ledger")
    result = ingest_feed(spark, source, spec, f"{out_root}/bronze", ledger, as_of, cursor,
                         lookback_days)
    if result["status"] != "SUCCESS":
        raise RuntimeError(f"loading {spec.name} failed; the ledger under {out_root} has the error")
    schema = select_new(source, spec, cursor, as_of).schema
    if not result["rows_loaded"]:
        return spark.createDataFrame([], schema)
    stored = sinks.read_known(spark, f"{out_root}/bronze/{spec.name}",
                              T.StructType([*schema, T.StructField(LOADED_AT, T.TimestampType())]))
    return stored.where(F.col(LOADED_AT) == F.lit(result[LOADED_AT])).select(*schema.names)


def load_feed(spark: SparkSession, root: str, feed: str, cursor=None, as_of=PERIOD_END,
              out_root: str | None = None) -> DataFrame:
    return load_source(spark, Raw(spark, root).table(feed), FEEDS[feed], cursor, as_of, out_root)


def ingest_billing_usage(spark: SparkSession, root: str, cursor=None) -> DataFrame:
    return load_feed(spark, root, "billing_usage", cursor)


def ingest_list_prices(spark: SparkSession, root: str, cursor=None) -> DataFrame:
    return load_feed(spark, root, "list_prices", cursor)


def ingest_clusters(spark: SparkSession, root: str, cursor=None) -> DataFrame:
    return load_feed(spark, root, "clusters", cursor)


def ingest_warehouses(spark: SparkSession, root: str, cursor=None) -> DataFrame:
    return load_feed(spark, root, "warehouses", cursor)


def ingest_jobs(spark: SparkSession, root: str, cursor=None) -> DataFrame:
    return load_feed(spark, root, "jobs", cursor)


def ingest_declarative_flows(spark: SparkSession, root: str, cursor=None) -> DataFrame:
    return load_feed(spark, root, "declarative_flows", cursor)


def ingest_job_runs(spark: SparkSession, root: str, cursor=None) -> DataFrame:
    return load_feed(spark, root, "job_run_timeline", cursor)


def ingest_task_runs(spark: SparkSession, root: str, cursor=None) -> DataFrame:
    return load_feed(spark, root, "job_task_run_timeline", cursor)


def ingest_node_timeline(spark: SparkSession, root: str, cursor=None) -> DataFrame:
    return load_feed(spark, root, "node_timeline", cursor)


def ingest_query_history(spark: SparkSession, root: str, cursor=None) -> DataFrame:
    return load_feed(spark, root, "query_history", cursor)


def ingest_audit_log(spark: SparkSession, root: str, cursor=None) -> DataFrame:
    return load_feed(spark, root, "audit_log", cursor)


def ingest_job_tasks(spark: SparkSession, root: str, cursor=None) -> DataFrame:
    """Job task definitions past the cursor into bronze. Without a task definition feed the
    definitions are derived from the task run timeline (first period showing each dependency
    list)."""
    defs = task_definitions(Raw(spark, root).job_task_run_timeline)
    return load_source(spark, defs, OPTIONAL_FEEDS["job_tasks"], cursor)


def load_optional(spark: SparkSession, root: str, feed: str, as_of=PERIOD_END,
                  out_root: str | None = None) -> DataFrame:
    return load_source(spark, Raw(spark, root).table(feed), OPTIONAL_FEEDS[feed], None, as_of,
                       out_root)


def ingest_node_types(spark: SparkSession, root: str) -> DataFrame:
    """The node type catalogue into bronze. It is a snapshot without times: what is new in it is
    loaded."""
    return load_optional(spark, root, "node_types")


def ingest_warehouse_events(spark: SparkSession, root: str) -> DataFrame:
    return load_optional(spark, root, "warehouse_events")


def ingest_flow_updates(spark: SparkSession, root: str) -> DataFrame:
    return load_optional(spark, root, "pipeline_updates")


def ingest_storage_ops(spark: SparkSession, root: str) -> DataFrame:
    return load_optional(spark, root, "storage_ops")
