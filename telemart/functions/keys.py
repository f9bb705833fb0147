"""Surrogate keys and content fingerprints.

``surrogate_key`` is the join key of the star schema: SHA-256 hex of the parts joined by ``|``,
NULL when any part is NULL. ``fingerprint`` hashes whole rows for change detection and
de-duplication; it is canonical, so equal rows hash equal whatever the entry order of their maps,
and rows that differ anywhere (a NULL against an empty string included) hash differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY_SEPARATOR = "|"
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def ts_text(col: Column | str) -> Column:
    """Timestamp rendered as key text (UTC session): ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(_col(col), TIMESTAMP_TEXT)


def surrogate_key(*parts: Column | str) -> Column:
    """SHA-256 hex of the parts as text joined by ``|``; NULL if any part is NULL.

    ``concat`` (not ``concat_ws``) keeps the NULL-in, NULL-out rule. Pass timestamps through
    :func:`ts_text` first; string literals go in as ``F.lit``.
    """
    pieces: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(KEY_SEPARATOR))
        pieces.append(_col(part).cast("string"))
    return F.sha2(F.concat(*pieces), 256)


def canonical(col: Column, dtype: T.DataType) -> Column:
    """A value with a stable, order-free encoding: maps become key-sorted entry arrays,
    timestamps epoch microseconds and dates epoch days; NULL stays NULL at every level."""
    if isinstance(dtype, T.StructType):
        inner = F.struct(*[canonical(col[f.name], f.dataType).alias(f.name) for f in dtype.fields])
        return F.when(col.isNotNull(), inner)
    if isinstance(dtype, T.MapType):
        return F.array_sort(F.transform(
            F.map_entries(col),
            lambda e: F.struct(canonical(e["key"], dtype.keyType).alias("k"),
                               canonical(e["value"], dtype.valueType).alias("v"))))
    if isinstance(dtype, T.ArrayType):
        return F.transform(col, lambda x: canonical(x, dtype.elementType))
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(col)
    if isinstance(dtype, T.TimestampNTZType):
        return F.unix_micros(col.cast("timestamp"))
    if isinstance(dtype, T.DateType):
        return F.unix_date(col)
    return col


def fingerprint(df: DataFrame, columns: list[str] | None = None) -> Column:
    """SHA-256 hex (64 lower-case characters) over the given columns (default: all).

    The encoding is JSON of the canonical values keyed by column name, so a NULL field and an
    empty one cannot collide and no delimiter can be forged by the data.
    """
    fields = {f.name: f for f in df.schema.fields}
    names = columns if columns is not None else list(fields)
    encoded = F.struct(*[canonical(F.col(f"`{n}`"), fields[n].dataType).alias(n) for n in names])
    return F.sha2(F.to_json(encoded), 256)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
