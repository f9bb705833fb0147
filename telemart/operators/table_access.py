"""Which tables SQL statements read and write, taken from their text, and what is built from what."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemart.sources.sinks import materialize

#: String literals and comments; an unclosed one runs to the end. A doubled quote starts a literal of its
#: own, which does the same. Possessive, so that length costs no stack.
NOT_CODE = r"'[^']*+(?:'|\z)|--[^\r\n]*+|/\*(?s:.*?)(?:\*/|\z)"
#: A keyword, white space and a table name, which has a dot inside.
TABLE_USE = (r"(?i)(?<![\p{L}\p{N}_.])(?:(?:into|overwrite)(?:\s+table)?|update|delete\s+from"
             r"|create\s+(?:or\s+replace\s+)?table(?:\s+if\s+not\s+exists)?|from|join|using)"
             r"\s+(?=[\w.]+\.[\w.])[\w.]++")


def tables_used(text: Column) -> Column:
    """The distinct tables of a statement as an array of (table_name, access); names in lower case,
    access READ or WRITE."""
    uses = F.regexp_extract_all(F.regexp_replace(text, NOT_CODE, " "), F.lit(TABLE_USE), F.lit(0))
    return F.array_distinct(F.transform(uses, lambda use: F.struct(
        F.lower(F.regexp_extract(use, r"[\w.]+\z", 0)).alias("table_name"),
        F.when(use.rlike(r"(?i)^(?:from|join|using)\s"), "READ").otherwise("WRITE").alias("access"))))


def _finished(statements: DataFrame) -> DataFrame:
    return statements.where((F.col("execution_status") == "FINISHED")
                            & F.col("statement_text").isNotNull())


def data_access_report(statements: DataFrame) -> DataFrame:
    """Who read or wrote which table: finished statements, first and last time."""
    return _finished(statements).select(
        "executed_by", "start_time", F.inline(tables_used(F.col("statement_text")))).groupBy(
        "table_name", "executed_by", "access").agg(
        F.count("*").alias("statement_count"), F.min("start_time").alias("first_access"),
        F.max("start_time").alias("last_access"))


def table_lineage(statements: DataFrame) -> DataFrame:
    """Every table that is built from another, directly or through others.

    A statement links the tables it reads to those it writes. Paths grow by one link a round; a pair is
    kept in the round that first reaches it, which gives the fewest steps. Tables in a circle reach each
    other but not themselves.
    """
    used = tables_used(F.col("statement_text"))

    def names(access: str) -> Column:
        return F.transform(F.filter("used", lambda u: u["access"] == access), lambda u: u["table_name"])

    direct = materialize(_finished(statements).select("start_time", used.alias("used")).select(
        "start_time", names("WRITE").alias("written"), F.explode(names("READ")).alias("source_table"))
        .select("start_time", "source_table", F.explode("written").alias("target_table"))
        .where("source_table != target_table").groupBy("source_table", "target_table").agg(
        F.lit(1).alias("steps"), F.count("*").alias("statement_count"),
        F.max("start_time").alias("last_written")))
    links = direct.select(F.col("source_table").alias("target_table"),
                          F.col("target_table").alias("next_table"))
    found, reached, steps = direct, direct, 1
    while not reached.isEmpty():
        steps += 1
        further = reached.join(links, "target_table").where("source_table != next_table").select(
            "source_table", F.col("next_table").alias("target_table")).distinct()
        reached = materialize(further.join(found, ["source_table", "target_table"], "left_anti").select(
            "*", F.lit(steps).alias("steps"), F.lit(0).cast("long").alias("statement_count"),
            F.lit(None).cast("timestamp").alias("last_written")))
        found = found.unionByName(reached)
    return found
