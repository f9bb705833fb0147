"""Sharing telemetry without its people: e-mail addresses become pseudonyms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemart.sources import sinks

_WORD = r"\p{L}\p{M}\p{Nd}"
#: An address. It starts where a run of its characters does or where the address before it ended, so long
#: runs are tried once. Dots and hyphens at its end do not belong to it.
EMAIL = (rf"(?:(?<![{_WORD}._%+-])|\G)[{_WORD}._%+-]++"
         rf"@[{_WORD}.-]*[{_WORD}]")


def pseudonym(address: Column, secret: str) -> Column:
    """A keyed hash of the address, whatever its case. Without the secret it can't be recomputed."""
    inner = F.sha2(F.concat(F.lit(f"{secret}|"), F.lower(address)), 256)
    return F.concat(F.lit("person-"), F.sha2(F.concat(F.lit(f"{secret}|"), inner), 256))


def addresses(text: Column) -> Column:
    """The e-mail addresses in a text, from left to right."""
    return F.when(F.contains(text, F.lit("@")), F.regexp_extract_all(text, F.lit(EMAIL), F.lit(0))
                  ).otherwise(F.array().cast("array<string>"))


def hide_addresses(text: Column, secret: str) -> Column:
    """The text with each e-mail address replaced by its pseudonym."""
    hidden = F.transform(addresses(text), lambda a: pseudonym(a, secret))
    between = F.split(text, EMAIL, -1)
    joined = F.array_join(F.zip_with(between, hidden, lambda gap, name: F.concat(
        gap, F.coalesce(name, F.lit("")))), "")
    return F.when(F.contains(text, F.lit("@")), joined).otherwise(text)


def _rewritten(value: Column, kind: T.DataType, secret: str) -> Column:
    """The value with all texts in it rewritten; keys of maps stay."""
    if isinstance(kind, T.StringType):
        return hide_addresses(value, secret)
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda v: _rewritten(v, kind.elementType, secret))
    if isinstance(kind, T.MapType):
        return F.transform_values(value, lambda _, v: _rewritten(v, kind.valueType, secret))
    if isinstance(kind, T.StructType):
        fields = [_rewritten(value.getField(f.name), f.dataType, secret).alias(f.name) for f in kind]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value


def _found(value: Column, kind: T.DataType) -> Column | None:
    """The addresses anywhere in the value as an array that may be NULL; None if its type has no text."""
    if isinstance(kind, T.StringType):
        return addresses(value)
    if isinstance(kind, T.MapType):
        return _found(F.map_values(value), T.ArrayType(kind.valueType))
    if isinstance(kind, T.ArrayType):
        if _found(F.lit(None), kind.elementType) is None:
            return None
        return F.flatten(F.transform(value, lambda v: F.coalesce(
            _found(v, kind.elementType), F.array().cast("array<string>"))))
    if isinstance(kind, T.StructType):
        return _joined([_found(value.getField(f.name), f.dataType) for f in kind])
    return None


def _joined(parts: list[Column | None]) -> Column | None:
    texts = [F.coalesce(p, F.array().cast("array<string>")) for p in parts if p is not None]
    return F.concat(*texts) if texts else None


def people_in(df: DataFrame) -> Column:
    """The distinct lower-cased e-mail addresses in all columns of a row."""
    found = _joined([_found(F.col(f"`{f.name}`"), f.dataType) for f in df.schema])
    none = F.array().cast("array<string>")
    return none if found is None else F.array_distinct(F.transform(found, F.lower))


def write_pseudonymized(df: DataFrame, path: str, secret: str) -> tuple[int, int, int]:
    """Writes a copy of the table without e-mail addresses. Returns the number of its rows, of rows that
    held an address, and of different addresses."""
    copy = df.select(*[_rewritten(F.col(f"`{f.name}`"), f.dataType, secret).alias(f.name)
                       for f in df.schema])
    sinks.overwrite(copy, path, reads_target=False)
    # Rows of the same people are counted together before the addresses are told apart.
    groups = df.select(people_in(df).alias("people")).groupBy("people").agg(F.count("*").alias("n"))
    per_person = groups.select("n", F.posexplode_outer("people")).groupBy(
        "col").agg(F.sum(F.when(F.coalesce("pos", F.lit(0)) == 0, F.col("n"))).alias("rows"))
    rows, changed, people = per_person.agg(
        F.coalesce(F.sum("rows"), F.lit(0)), F.coalesce(F.sum(F.when(
            F.col("col").isNotNull(), F.col("rows"))), F.lit(0)), F.count("col")).first()
    return rows, changed, people
