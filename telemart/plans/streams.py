"""Continuous jobs over the raw feeds under a root folder, drained once (available-now trigger).

Outputs and stream checkpoints go to a fresh folder under the session's checkpoint folder unless
one is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemart.session import new_run_dir
from telemart.streaming import jobs


def usage_stream_ingest(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Billing usage streamed into the bronze usage table; the table once drained."""
    out = out_root or new_run_dir(spark, "usage-stream")
    return jobs.usage_stream_ingest(spark, root, f"{out}/bronze_billing_usage",
                                    f"{out}/_checkpoint")


def node_usage_stream_hourly(spark: SparkSession, root: str,
                             out_root: str | None = None) -> DataFrame:
    """Hourly node usage maintained from streamed samples; the hourly table once drained."""
    out = out_root or new_run_dir(spark, "node-stream")
    return jobs.node_usage_stream_hourly(spark, root, out, f"{out}/_checkpoint").select(
        "workspace_id", "cluster_id", "instance_id", "hour", "avg_cpu_user", "avg_mem_used",
        "sent_bytes", "received_bytes", "min_disk_free_bytes", "sample_count")


def failed_access_stream(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Alerts on repeated failed requests from the streamed audit log; the alert table."""
    out = out_root or new_run_dir(spark, "access-stream")
    return jobs.failed_access_stream(spark, root, f"{out}/alerts", f"{out}/_checkpoint")
