"""Size checks that guard broadcast joins.

A side is broadcast only when a cheap count proves it small; otherwise the join stays a shuffle and
adaptive execution decides at run time. The bound is on rows because every side broadcast here is
a narrow projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
