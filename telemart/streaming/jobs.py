"""Structured Streaming forms of the continuous jobs.

Each job reads a raw feed as a file stream, processes micro-batches with ``foreachBatch`` and
writes Parquet tables idempotently: a micro-batch replayed after a failure (Spark re-runs the last
uncommitted batch from the checkpoint) rewrites the same rows instead of adding them again.
``trigger(availableNow=True)`` drains what has arrived and stops, so the same code runs as a
scheduled catch-up or, with a processing-time trigger, continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemart.functions.keys import fingerprint
from telemart.operators import gold, silver
from telemart.session import ensure_utc
from telemart.sources import sinks
from telemart.sources.tables import table_path


def feed_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None
                ) -> DataFrame:
    """A raw feed under ``folder`` as a file stream (schema taken from the files at start). The feed
    is a Parquet file, a folder of part files, or several of either whose names start alike."""
    schema = spark.read.parquet(table_path(folder, table)).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def _run(stream: DataFrame, fn, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# --- usage ingest -----------------------------------------------------------------------------

USAGE_STREAM_COLUMNS = ["record_id", "workspace_id", "usage_start_time", "usage_date",
                        "usage_quantity", "record_type", "ingestion_date", "record_hash"]


def usage_ingest_batch(spark: SparkSession, batch: DataFrame, bronze_path: str) -> None:
    """Append the batch's rows not yet in bronze: one per content hash.

    Only bronze partitions of the days in the batch are read for the anti-join (partition
    pruning); late rows of any age are still admitted, and a replayed batch appends nothing.
    """
    rows = (batch.withColumn("record_hash", fingerprint(batch))
            .dropDuplicates(["record_hash"])
            .select(*USAGE_STREAM_COLUMNS))
    if sinks.table_exists(spark, bronze_path):
        days = rows.select("usage_date").distinct()
        loaded = (sinks.read_evolving(spark, bronze_path)
                  .join(F.broadcast(days), "usage_date", "left_semi").select("record_hash"))
        rows = rows.join(loaded, "record_hash", "left_anti").select(*USAGE_STREAM_COLUMNS)
    sinks.append(rows, bronze_path, ["usage_date"])


def usage_stream_ingest(spark: SparkSession, folder: str, bronze_path: str, checkpoint: str,
                        max_files: int | None = None, available_now: bool = True) -> DataFrame:
    """Ingest billing usage continuously into bronze; returns the bronze table once drained."""
    ensure_utc(spark)
    stream = feed_stream(spark, folder, "billing_usage", max_files)
    _run(stream, lambda df, _id: usage_ingest_batch(spark, df, bronze_path), checkpoint,
         available_now)
    return sinks.read_evolving(spark, bronze_path).select(*USAGE_STREAM_COLUMNS)


# --- hourly node usage --------------------------------------------------------------------------

def node_usage_batch(spark: SparkSession, batch: DataFrame, silver_path: str,
                     hourly_path: str) -> None:
    """Merge the batch's samples into silver node usage and recompute the hours they touch.

    Silver and hourly tables are partitioned by day; only the days present in the batch are
    rewritten (resent samples resolved as in silver, exact copies once), so a replayed batch
    yields the same partitions.
    """
    days = batch.select(F.to_date("start_time").alias("start_date")).distinct()
    incoming = batch.select(*[c for c in batch.columns if c != "account_id"]) \
        if "account_id" in batch.columns else batch
    if sinks.table_exists(spark, silver_path):
        existing = (sinks.read_evolving(spark, silver_path)
                    .join(F.broadcast(days), "start_date", "left_semi").drop("start_date"))
        incoming = existing.unionByName(incoming.select(*existing.columns))
    merged = silver.silver_node_usage(incoming)
    sinks.replace_partitions(merged, silver_path, ["start_date"])
    touched = (sinks.read_evolving(spark, silver_path)
               .join(F.broadcast(days), "start_date", "left_semi"))
    hourly = (gold.fct_node_usage_hourly(touched)
              .withColumn("hour_date", F.to_date("hour")))
    sinks.replace_partitions(hourly, hourly_path, ["hour_date"])


def node_usage_stream_hourly(spark: SparkSession, folder: str, out_root: str, checkpoint: str,
                             max_files: int | None = None,
                             available_now: bool = True) -> DataFrame:
    """Maintain hourly node usage from streamed per-minute samples; returns the hourly table."""
    ensure_utc(spark)
    silver_path, hourly_path = f"{out_root}/silver_node_usage", f"{out_root}/node_usage_hourly"
    stream = feed_stream(spark, folder, "node_timeline", max_files)
    _run(stream, lambda df, _id: node_usage_batch(spark, df, silver_path, hourly_path),
         checkpoint, available_now)
    return sinks.read_evolving(spark, hourly_path).drop("hour_date")


# --- failed access alerts -----------------------------------------------------------------------

ALERT_SCHEMA = T.StructType([
    T.StructField("workspace_id", T.StringType()), T.StructField("identity", T.StringType()),
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("failed_count", T.LongType()),
])


def failed_requests(audit: DataFrame) -> DataFrame:
    """The 401 and 403 responses to a known identity, each event id once."""
    ident = F.coalesce("user_identity.user_id", "user_identity.email",
                       "user_identity.service_principal_name")
    return (audit.where(F.col("response.status_code").isin(401, 403) & ident.isNotNull())
            .select("event_id", "workspace_id", ident.alias("identity"), "event_time",
                    F.to_date("event_time").alias("event_date"))
            .dropDuplicates(["event_date", "event_id"]))


def failed_access_counts(failed: DataFrame, threshold: int) -> DataFrame:
    """Ten-minute windows with at least ``threshold`` failed requests of one identity."""
    window = F.window("event_time", "10 minutes").alias("w")
    return (failed.groupBy("event_date", "workspace_id", "identity", window)
            .agg(F.count(F.lit(1)).alias("failed_count"))
            .where(F.col("failed_count") >= threshold)
            .select("workspace_id", "identity", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "failed_count", "event_date"))


def alerts_batch(spark: SparkSession, batch: DataFrame, events_path: str, alerts_path: str,
                 threshold: int) -> None:
    """Store the batch's new failed requests and count the days they touch again.

    Requests are kept by day, so events count whenever they arrive, in any order, and a repeated
    batch adds nothing. The touched days reach the scans as literals: only they are read.
    """
    new = sinks.materialize(failed_requests(batch))
    days = [r[0] for r in new.select("event_date").distinct().collect()]
    if not days:
        return
    if sinks.table_exists(spark, events_path):
        known = sinks.read_known(spark, events_path, new.schema).where(
            F.col("event_date").isin(days))
        new = new.join(known, ["event_date", "event_id"], "left_anti").select(*new.columns)
    sinks.append(new, events_path, ["event_date"])
    touched = sinks.read_known(spark, events_path, new.schema).where(F.col("event_date").isin(days))
    sinks.replace_partitions(failed_access_counts(touched, threshold), alerts_path, ["event_date"])


def failed_access_stream(spark: SparkSession, folder: str, alerts_path: str, checkpoint: str,
                         max_files: int | None = None, available_now: bool = True,
                         threshold: int = 3) -> DataFrame:
    """Alert on identities with repeated failed requests; returns the alert table once drained. The
    failed requests themselves are kept beside it, in ``<alerts_path>_events``."""
    ensure_utc(spark)
    stream = feed_stream(spark, folder, "audit_log", max_files)
    _run(stream, lambda df, _id: alerts_batch(spark, df, f"{alerts_path}_events", alerts_path,
                                              threshold), checkpoint, available_now)
    if not sinks.table_exists(spark, alerts_path):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return sinks.read_evolving(spark, alerts_path).select(*ALERT_SCHEMA.fieldNames())
