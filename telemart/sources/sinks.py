"""Writing tables: appends, safe rewrites, partition replacement, retention and compaction.

Parquet has no transactions, so every rewrite first materialises the new content as a reliable
checkpoint in the cluster's shared checkpoint folder; only then is the target overwritten. A plan
that reads a table can therefore replace that same table, and a lost executor re-reads the
checkpoint instead of a half-written target.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemart.session import work_dir

# Retention windows in days: environment -> layer -> days.
RETENTION_DAYS = {
    "dev": {"bronze": 90, "silver": 180, "gold": 365},
    "staging": {"bronze": 180, "silver": 365, "gold": 730},
    "prod": {"bronze": 365, "silver": 730, "gold": 1095},
}


PARTITION_DATE_COLUMNS = ("load_date", "start_date", "start_day", "usage_date", "event_date",
                          "change_date", "day")
_setting = threading.Lock()


def read_evolving(spark: SparkSession, path: str) -> DataFrame:
    """A table whose files may carry more columns over time (schemas merged on read).

    Partition values are read as text (ids such as workspace ids must not become numbers); the
    known day columns are turned back into dates.
    """
    key = "spark.sql.sources.partitionColumnTypeInference.enabled"
    with _setting:  # loads of several tables may run at once
        previous = spark.conf.get(key)
        spark.conf.set(key, "false")
        try:
            df = spark.read.option("mergeSchema", "true").parquet(path)
        finally:
            spark.conf.set(key, previous)
    dates = {c: F.col(c).cast("date") for c in PARTITION_DATE_COLUMNS
             if c in df.columns and dict(df.dtypes)[c] == "string"}
    return df.withColumns(dates) if dates else df


def read_known(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table whose schema the caller knows; no file is opened before the query runs."""
    return spark.read.schema(schema).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists and holds data (looks at names only)."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(folder) and any(
        not entry.getPath().getName().startswith(("_", ".")) for entry in fs.listStatus(folder))


def by_partition(df: DataFrame, partition_by: list[str] | None, within: str | None = None
                 ) -> DataFrame:
    """Rows in ranges of their partition values, as many as the session has shuffle partitions, so
    that the files of many small values are written in parallel and each value has one file, or two
    where ranges meet. ``within`` also splits a single large value."""
    if not partition_by:
        return df
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(tasks, *partition_by, *([within] if within else []))


def append(df: DataFrame, path: str, partition_by: list[str] | None = None,
           arranged: bool = False) -> None:
    """Append rows; files with new columns are accepted (readers merge schemas). ``arranged`` rows
    are already brought together by partition."""
    w = (df if arranged else by_partition(df, partition_by)).write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """The frame's rows as a reliable checkpoint (lineage cut, safe to overwrite its sources)."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None,
              reads_target: bool = True) -> None:
    """Replace a table with the frame's rows. When the frame may read the table itself
    (``reads_target``), its rows are first materialised as a checkpoint."""
    staged = materialize(df) if reads_target else df
    w = by_partition(staged, partition_by).write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def store(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with the frame's rows and return it as stored."""
    overwrite(df, path, partition_by, reads_target=False)
    return read_known(df.sparkSession, path, df.schema)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str],
                       expected: set[tuple] = frozenset()) -> None:
    """Replace only the partitions present in the frame (a rerun overwrites, never duplicates).

    Partitions in ``expected`` that the frame has no rows for are left with an empty file.
    """
    staged = materialize(df)
    by_partition(staged, partition_by).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
    if expected:
        present = {tuple(r) for r in staged.select(*partition_by).distinct().collect()}
        rows = df.sparkSession.createDataFrame([], staged.drop(*partition_by).schema)
        for values in expected - present:
            folder = "/".join(f"{c}={v}" for c, v in zip(partition_by, values, strict=True))
            rows.write.mode("overwrite").parquet(f"{path}/{folder}")


def truncate(spark: SparkSession, path: str, schema) -> None:
    """Leave the table in place with no rows."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def retention_days(layer: str, env: str) -> int:
    return RETENTION_DAYS[env][layer]


def apply_retention(df: DataFrame, time_col: str, layer: str, env: str, as_of,
                    current_col: str | None = None) -> DataFrame:
    """Rows with ``time_col >= as_of - N days`` for the layer and environment; repeated rows are
    kept. With ``current_col`` (type-2 history), a current row is never dropped."""
    days = retention_days(layer, env)
    cutoff = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {days} DAYS")
    keep = F.col(time_col) >= cutoff
    if current_col:
        keep = keep | F.coalesce(F.col(current_col), F.lit(False))
    return df.where(keep)


def retain_table(spark: SparkSession, path: str, time_col: str, layer: str, env: str, as_of,
                 current_col: str | None = None,
                 partition_by: list[str] | None = None) -> DataFrame:
    """Delete expired rows from a stored table (rewrite) and return the table as stored."""
    kept = apply_retention(read_evolving(spark, path), time_col, layer, env, as_of, current_col)
    overwrite(kept, path, partition_by)
    return read_evolving(spark, path)


def compact(df: DataFrame, partition_cols: list[str], sort_cols: list[str]) -> DataFrame:
    """Rows laid out for rewriting: range-partitioned on (partition values, sort keys) and sorted
    within each task, so each output file is sorted and a hot partition value is split across
    several tasks instead of landing in one."""
    keys = [*partition_cols, *sort_cols]
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def compact_table(spark: SparkSession, path: str, partition_cols: list[str],
                  sort_cols: list[str], derived: dict | None = None,
                  max_records_per_file: int = 5_000_000) -> DataFrame:
    """Rewrite a table's small files into fewer sorted files per partition, rows unchanged.

    ``derived`` adds partition columns computed from the rows (e.g. a date of a timestamp); they
    become directory values and are dropped again when the table is read back.
    """
    src = read_evolving(spark, path)
    original = src.columns
    laid = src.withColumns(derived or {})
    staged = materialize(compact(laid, partition_cols, sort_cols))
    (staged.write.mode("overwrite").partitionBy(*partition_cols)
     .option("maxRecordsPerFile", max_records_per_file).parquet(path))
    return read_evolving(spark, path).select(*original)
