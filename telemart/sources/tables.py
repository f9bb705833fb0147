"""Reading the raw telemetry tables.

Each raw feed is one Parquet dataset named after the table under a root folder. Readers stay lazy so
that Catalyst can push filters and column pruning into the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from telemart.session import ensure_utc

RAW_TABLES = (
    "billing_usage",
    "list_prices",
    "clusters",
    "warehouses",
    "jobs",
    "declarative_flows",
    "job_run_timeline",
    "job_task_run_timeline",
    "node_timeline",
    "query_history",
    "audit_log",
    "load_ledger",
)


#: Columns that are read of the optional feeds.
OPTIONAL_TABLES = {
    "node_types": "node_type string, core_count double, memory_mb bigint, gpu_count bigint",
    "pipeline_updates": "workspace_id string, pipeline_id string, update_id string, "
                        "start_time timestamp, end_time timestamp, result_state string, "
                        "trigger_type string, update_type string, performance_target string",
    "warehouse_events": "workspace_id string, warehouse_id string, event_type string, "
                        "event_time timestamp, cluster_count int",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_optional(spark: SparkSession, root: str, name: str, schema: T.StructType | str
                  ) -> DataFrame:
    """An optional feed: a missing dataset reads as an empty frame of the given schema."""
    try:
        return spark.read.parquet(table_path(root, name))
    except Exception as exc:  # the analyser reports a missing path at read time
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


class Raw:
    """Lazy accessors for the raw tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        ensure_utc(spark)
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def optional(self, name: str) -> DataFrame:
        return read_optional(self.spark, self.root, name, OPTIONAL_TABLES[name])

    @cached_property
    def billing_usage(self) -> DataFrame:
        return self.table("billing_usage")

    @cached_property
    def list_prices(self) -> DataFrame:
        return self.table("list_prices")

    @cached_property
    def clusters(self) -> DataFrame:
        return self.table("clusters")

    @cached_property
    def warehouses(self) -> DataFrame:
        return self.table("warehouses")

    @cached_property
    def jobs(self) -> DataFrame:
        return self.table("jobs")

    @cached_property
    def declarative_flows(self) -> DataFrame:
        return self.table("declarative_flows")

    @cached_property
    def job_run_timeline(self) -> DataFrame:
        return self.table("job_run_timeline")

    @cached_property
    def job_task_run_timeline(self) -> DataFrame:
        return self.table("job_task_run_timeline")

    @cached_property
    def node_timeline(self) -> DataFrame:
        return self.table("node_timeline")

    @cached_property
    def query_history(self) -> DataFrame:
        return self.table("query_history")

    @cached_property
    def audit_log(self) -> DataFrame:
        return self.table("audit_log")

    @cached_property
    def load_ledger(self) -> DataFrame:
        return self.table("load_ledger")

    @cached_property
    def node_types(self) -> DataFrame:
        return self.optional("node_types")

    @cached_property
    def pipeline_updates(self) -> DataFrame:
        return self.optional("pipeline_updates")
