"""Compute jobs: staging, type-2 history and dimension of clusters and warehouses, their tags,
node usage and efficiency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemart.operators import gold, reports, sequences, tagging, warehouses
from telemart.plans import common
from telemart.session import new_run_dir
from telemart.sources import sinks
from telemart.sources.tables import Raw


def stage_compute(spark: SparkSession, root: str) -> DataFrame:
    """Cluster and warehouse change rows in one compute shape."""
    return common.staged_compute(Raw(spark, root))


def compute_history_build(spark: SparkSession, root: str, out_root: str | None = None
                          ) -> DataFrame:
    """Builds and stores the type-2 history of clusters and warehouses."""
    folder = out_root or new_run_dir(spark, "silver")
    return sinks.store(common.compute_history(Raw(spark, root)), f"{folder}/compute_history")


def dim_compute(spark: SparkSession, root: str) -> DataFrame:
    """Current compute dimension."""
    return common.dim_compute(Raw(spark, root))


def dim_node_type(spark: SparkSession, root: str) -> DataFrame:
    """Node types in use, keyed by surrogate key, with their hardware where the catalogue has it."""
    raw = Raw(spark, root)
    return gold.dim_node_type(raw.clusters, raw.node_types)


def extract_standard_tags(spark: SparkSession, root: str) -> DataFrame:
    """Standard tag values of each current compute entity."""
    dim = common.dim_compute(Raw(spark, root))
    out = tagging.extract_standard_tags(dim)
    return out.select("compute_sk", *[c for c in out.columns if c.startswith("extracted_")])


def validate_tags(spark: SparkSession, root: str) -> DataFrame:
    """Tag map status (missing, empty, valid) of each current compute entity."""
    return tagging.validate_tags(common.dim_compute(Raw(spark, root))).select(
        "compute_sk", "tag_validation_status", "tag_count")


def normalize_tags(spark: SparkSession, root: str) -> DataFrame:
    """Tag maps with normalised keys for each current compute entity."""
    return tagging.normalize_tags(common.dim_compute(Raw(spark, root))).select(
        "compute_sk", "tags_normalized")


def silver_node_usage(spark: SparkSession, root: str) -> DataFrame:
    """One node sample per workspace, cluster, instance and start minute."""
    return common.silver_nodes(Raw(spark, root))


def fct_node_usage_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly node usage per instance."""
    return gold.fct_node_usage_hourly(common.silver_nodes(Raw(spark, root)))


def resource_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Per cluster CPU and memory use with idle and oversized flags."""
    raw = Raw(spark, root)
    return reports.resource_efficiency(common.silver_nodes(raw), common.dim_compute(raw))


def rightsize_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Per cluster, the smallest node type that would have carried its workers' peak load."""
    raw = Raw(spark, root)
    return reports.rightsize_clusters(common.silver_nodes(raw), raw.clusters, raw.node_types)


def warehouse_uptime(spark: SparkSession, root: str, as_of=common.PERIOD_END) -> DataFrame:
    """Time each SQL warehouse spent in each state up to ``as_of``."""
    return sequences.warehouse_uptime(Raw(spark, root).optional("warehouse_events"), as_of)


def warehouse_idle_time(spark: SparkSession, root: str, as_of=common.PERIOD_END) -> DataFrame:
    """Per SQL warehouse, how long it was up and how much of that without a running statement."""
    raw = Raw(spark, root)
    states = sequences.warehouse_states(raw.optional("warehouse_events"), as_of)
    return warehouses.warehouse_idle_time(states, common.statements_with(raw))


# Reference SQL (DuckDB, raw tables as views) for node usage.

SILVER_NODE_USAGE_SQL = """
SELECT workspace_id, cluster_id, instance_id, start_time, end_time, driver, cpu_user_percent,
       cpu_system_percent, cpu_wait_percent, mem_used_percent, mem_swap_percent, network_sent_bytes,
       network_received_bytes, disk_free_bytes_per_mount_point, CAST(start_time AS DATE) AS start_date
FROM (SELECT *, row_number() OVER (PARTITION BY workspace_id, cluster_id, instance_id, start_time
        ORDER BY cpu_user_percent DESC NULLS LAST, cpu_system_percent DESC NULLS LAST,
                 mem_used_percent DESC NULLS LAST, network_sent_bytes DESC NULLS LAST,
                 cpu_wait_percent DESC NULLS LAST, mem_swap_percent DESC NULLS LAST,
                 network_received_bytes DESC NULLS LAST, end_time DESC NULLS LAST) AS rn
      FROM node_timeline) WHERE rn = 1
"""

FCT_NODE_USAGE_HOURLY_SQL = """
SELECT workspace_id, cluster_id, instance_id, date_trunc('hour', start_time) AS hour,
       avg(cpu_user_percent) AS avg_cpu_user, avg(cpu_system_percent) AS avg_cpu_system,
       avg(cpu_wait_percent) AS avg_cpu_wait, avg(mem_used_percent) AS avg_mem_used,
       avg(mem_swap_percent) AS avg_mem_swap, CAST(sum(network_sent_bytes) AS BIGINT) AS sent_bytes,
       CAST(sum(network_received_bytes) AS BIGINT) AS received_bytes,
       min(list_min(map_values(disk_free_bytes_per_mount_point))) AS min_disk_free_bytes,
       count(*) AS sample_count
FROM (""" + SILVER_NODE_USAGE_SQL + """) GROUP BY 1, 2, 3, 4
"""
