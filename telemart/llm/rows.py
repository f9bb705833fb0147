"""Helpers shared by the corpus operators: row identity, whole texts, reliable intermediates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemart.session import new_run_dir, work_dir

#: Name of the column that tells repeated rows apart while an operator runs.
ROW = "__row_position"
#: Rows of a file that can be told apart.
FILE_ROWS = 1 << 40
#: Whether Spark deletes a query's shuffle files as soon as the query has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _scan_only(df: DataFrame) -> bool:
    """Whether the frame takes rows from one table and neither joins, repeats nor groups them."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def numbered(df: DataFrame) -> DataFrame:
    """The frame with each row's position: its file's number and its place in the file.

    Both belong to the stored table, so every later scan numbers the rows alike, however Spark then
    splits the files. Frames that are not plain scans of Parquet files are stored first.
    """
    place = {"__file": F.col("_metadata.file_path"), ROW: F.col("_metadata.row_index")}
    try:
        rows = df.withColumns(place) if _scan_only(df) else None
    except AnalysisException:  # another format
        rows = None
    if rows is None:
        return numbered(tabled(df))
    files = sorted(f for (f,) in rows.select("__file").distinct().collect())
    numbers = df.sparkSession.createDataFrame(
        [(f, i * FILE_ROWS) for i, f in enumerate(files)], "__file string, __first long")
    return rows.join(F.broadcast(numbers), "__file").withColumn(
        ROW, F.col(ROW) + F.col("__first")).drop("__file", "__first")


def with_running_total(df: DataFrame, amount: str, to: str) -> DataFrame:
    """The rows, stored, with ``to``: the sum of the long column ``amount`` over all rows before.

    The order is the frame's: by partition, then within it. The first pass stores every row with the
    sum inside its partition; the sums of whole partitions, one number each, then give the rest.
    """
    at = df.columns.index(amount)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            sizes = batch.column(at).to_numpy()
            ends = before + np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(sizes), part), pa.int64()),
                 pa.array(ends - sizes, pa.int64())], [*batch.schema.names, "__part", to])
            before = int(ends[-1]) if len(ends) else before

    rows = tabled(df.mapInArrow(run, f"{ddl(df)}, __part long, `{to}` long"))
    sums = rows.groupBy("__part").agg(F.sum(amount).alias("total")).toArrow().sort_by("__part")
    totals = sums["total"].to_numpy()
    starts = df.sparkSession.createDataFrame(pa.table(
        {"__part": sums["__part"], "__before": np.cumsum(totals) - totals}),
        "__part long, __before long")
    return rows.join(F.broadcast(starts), "__part").withColumn(
        to, F.col(to) + F.col("__before")).drop("__part", "__before")


def ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def whole_text(column: str = "text") -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def stored(df: DataFrame) -> DataFrame:
    """The rows as a checkpoint in the cluster's shared folder, so that several later steps read
    them instead of computing them again, also after an executor is lost."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def tabled(df: DataFrame) -> DataFrame:
    """The rows as a Parquet table in the cluster's shared folder: smaller than a checkpoint, and
    later steps read only the columns that they need. The shuffle files behind them are deleted at
    once, since only the table is read from then on."""
    spark = df.sparkSession
    path, before = new_run_dir(spark, "rows"), spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def pack(values: np.ndarray) -> bytes:
    """Whole numbers from 0 on in as many bytes as the greatest needs: that number of bytes, then all
    lowest bytes, all second ones and so on. Spark's compression shrinks such columns well."""
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + planes.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    width = packed[0]
    planes = np.frombuffer(packed, np.uint8, offset=1).reshape(width, -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, :width] = planes.T
    return values.view("<i8")[:, 0]


def packed_length(packed: bytes) -> int:
    return (len(packed) - 1) // packed[0]


def pack_sorted(values: np.ndarray) -> bytes:
    """Sorted whole numbers by their differences."""
    return pack(np.diff(values, prepend=0))


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed))
