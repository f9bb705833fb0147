"""The stored load ledger."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemart.operators import cursors
from telemart.sources import sinks

LEDGER_SCHEMA = T.StructType([
    T.StructField("source_table_name", T.StringType()),
    T.StructField("target_table_name", T.StringType()),
    T.StructField("watermark_column", T.StringType()),
    T.StructField("watermark_value", T.TimestampType()),
    T.StructField("last_updated", T.TimestampType()),
    T.StructField("processing_status", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("records_processed", T.LongType()),
    T.StructField("processing_duration_ms", T.LongType()),
    T.StructField("created_by", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_by", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])


class LedgerStore:
    """The append-only load ledger stored as a Parquet table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._writing = threading.Lock()  # loads run side by side

    def read(self) -> DataFrame:
        if sinks.table_exists(self.spark, self.path):
            return sinks.read_known(self.spark, self.path, LEDGER_SCHEMA).select(
                *cursors.LEDGER_COLUMNS)
        return self.spark.createDataFrame([], LEDGER_SCHEMA)

    def append(self, rows: DataFrame) -> None:
        with self._writing:
            sinks.append(rows.select(*cursors.LEDGER_COLUMNS), self.path)

    def cursor(self, source: str, target: str, column: str):
        """The key's current cursor, or None."""
        return cursors.cursor_for(self.read(), source, target, column)

    def replace(self, rows: DataFrame) -> None:
        sinks.overwrite(rows.select(*cursors.LEDGER_COLUMNS), self.path)

    def initialize_from(self, ledger: DataFrame) -> "LedgerStore":
        """Start this store from an existing ledger's rows (e.g. one kept elsewhere)."""
        if not sinks.table_exists(self.spark, self.path):
            sinks.append(ledger.select(*[F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMA]),
                         self.path)
        return self
