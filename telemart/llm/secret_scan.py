"""Secrets in texts: credential patterns plus strings of high entropy.

Besides three fixed patterns, long strings over one character class (hexadecimal, Base64) are taken
as candidates. A window slides over each candidate; the counts of the characters in it change by
one that enters and one that leaves, and the Shannon entropy follows from those counts. Candidates
whose entropy reaches their class's threshold somewhere are secrets unless the allow-list names
them. A placeholder word excuses only itself, not what stands beside it in the same candidate. All of
it is column expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemart.llm.rows import whole_text

ASSIGN = (r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ASSIGN_VALUE_GROUP, ASSIGN_LEAST = 2, 6
#: Patterns by kind, in the order in which spans with one start are listed.
PATTERNS = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}


@dataclass(frozen=True)
class CharacterClass:
    """Strings of at least ``window`` characters of ``alphabet`` are secret from ``bits`` of entropy
    per character on, measured over ``window`` characters."""

    kind: str
    pattern: str
    alphabet: str
    window: int
    bits: float


_DIGITS, _UPPER, _LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CLASSES = (
    CharacterClass("hex_entropy", "[0-9A-Fa-f]{20,}", _DIGITS + "ABCDEF" + "abcdef", 20, 3.0),
    CharacterClass("base64_entropy", "[A-Za-z0-9+/_-]{24,}={0,2}",
                   _UPPER + _LOWER + _DIGITS + "+/_-=", 24, 3.9),
)
#: Strings that match one of these as a whole are no secrets: numbers, plain words and paths of
#: them, UUIDs and integrity digests. Possessive, so that the length of a path costs no stack.
ALLOWED = (
    r"^[0-9]+$",
    r"^[+/_-]*+(?:[A-Z]?[a-z]++|[A-Z]++)(?:[+/_-]++(?:[A-Z]?[a-z]++|[A-Z]++))*+[+/_-]*+$",
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"^sha(256-([A-Za-z0-9+/_-]{43}=?|[0-9a-f]{64})|384-([A-Za-z0-9+/_-]{64}|[0-9a-f]{96})"
    r"|512-([A-Za-z0-9+/_-]{86}={0,2}|[0-9a-f]{128}))$",
)
#: Counting sequences and placeholders. The letters and digits around one belong to it; what other
#: characters set apart is judged by itself.
PLACEHOLDER = "0123456789|abcdefgh|example|placeholder|change_?me|x{8}"
MASK = "[SECRET]"
#: Growing arrays are copied in blocks of this size, so that many matches stay cheap.
BLOCK = 256
SPANS = "array<struct<start: bigint, rank: int, end: bigint, kind: string, found: string>>"


def _places(lengths: Column) -> Column:
    """``(start, end)`` of each match from an array of ``(gap, found)`` lengths."""
    place = "struct<start: bigint, end: bigint>"
    state = F.struct(F.lit(0).cast("long").alias("at"),
                     F.array().cast(f"array<{place}>").alias("open"),
                     F.array().cast(f"array<array<{place}>>").alias("full"))

    def step(acc: Column, x: Column) -> Column:
        start = acc["at"] + x["gap"]
        grown = F.concat(acc["open"], F.array(F.struct(
            start.alias("start"), (start + x["found"]).alias("end"))))
        fills = F.size(acc["open"]) == BLOCK - 1
        return F.struct(
            (start + x["found"]).alias("at"),
            F.when(fills, F.array().cast(f"array<{place}>")).otherwise(grown).alias("open"),
            F.when(fills, F.concat(acc["full"], F.array(grown))).otherwise(acc["full"])
            .alias("full"))

    return F.aggregate(lengths, state, step, lambda acc: F.concat(F.flatten(acc["full"]),
                                                                  acc["open"]))


def _matches(text: Column, kind: str, order: int, pattern: str) -> Column:
    """The pattern's matches as ``(start, rank, end, kind, found)``, in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    lengths = F.zip_with(F.split(text, pattern, -1), found, lambda gap, m: F.struct(
        F.length(gap).cast("long").alias("gap"), F.length(m).cast("long").alias("found")))
    spans = F.zip_with(_places(F.filter(lengths, lambda x: x["found"].isNotNull())), found,
                       lambda at, m: F.struct(
        at["start"].alias("start"), F.lit(order).alias("rank"), at["end"].alias("end"),
        F.lit(kind).alias("kind"), m.alias("found")))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPANS))


def peak_entropy(string: Column, cls: CharacterClass) -> Column:
    """The highest entropy, in bits per character, of the windows over a string of the class; 0 for
    a string shorter than the window."""
    def weight(n: Column) -> Column:
        return F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(F.lit(0.0))

    codes = F.transform(F.split(string, ""), lambda c: F.instr(F.lit(cls.alphabet), c) - 1)
    # Each step sees the character that enters and the one that leaves, -1 while none does.
    steps = F.zip_with(codes, F.concat(F.array_repeat(F.lit(-1), cls.window), codes),
                       lambda enters, leaves: F.struct(enters.alias("enters"),
                                                       leaves.alias("leaves")))
    state = F.struct(F.array_repeat(F.lit(0), len(cls.alphabet)).alias("counts"),
                     F.lit(0).alias("seen"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("peak"))

    def count(acc: Column, x: Column) -> Column:
        more = F.get(acc["counts"], x["enters"])
        less = F.get(acc["counts"], x["leaves"])
        change = F.when(x["enters"] == x["leaves"], F.lit(0.0)).otherwise(
            weight(more + 1) - weight(more)
            + F.when(x["leaves"] >= 0, weight(less - 1) - weight(less)).otherwise(F.lit(0.0)))
        return F.struct(
            F.transform(acc["counts"], lambda n, j: n + (j == x["enters"]).cast("int")
                        - (j == x["leaves"]).cast("int")).alias("counts"),
            (acc["seen"] + 1).alias("seen"), (acc["sum"] + change).alias("sum"),
            F.when(acc["seen"] >= cls.window, F.greatest(acc["peak"], _entropy(acc["sum"], cls)))
            .otherwise(acc["peak"]).alias("peak"))

    return F.aggregate(
        F.filter(steps, lambda x: x["enters"].isNotNull()), state, count,
        lambda acc: F.when(acc["seen"] >= cls.window, F.greatest(
            acc["peak"], _entropy(acc["sum"], cls))).otherwise(F.lit(0.0)))


def _entropy(weighted: Column, cls: CharacterClass) -> Column:
    """Entropy of a full window from the sum of n * log2(n) over its counts."""
    return F.lit(math.log2(cls.window)) - weighted / cls.window


def with_secrets(docs: DataFrame, text_col: str, to: str,
                 classes: tuple[CharacterClass, ...] = CLASSES,
                 allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """The frame with column ``to``: all secrets of the non-null texts, an array of ``(start, rank,
    end, kind, found)`` by start, then kind; code points, end exclusive. Strings of high entropy
    that a pattern's match covers are not repeated."""
    text, known = F.col(text_col), "|".join(f"(?:{p})" for p in allowed)
    assign, *others = (_matches(text, kind, i, p) for i, (kind, p) in enumerate(PATTERNS.items()))
    assign = F.filter(assign, lambda s: F.length(
        F.regexp_extract(s["found"], ASSIGN, ASSIGN_VALUE_GROUP)) >= ASSIGN_LEAST)
    docs = docs.withColumn(to, F.concat(assign, *others))

    def unknown(s: Column) -> Column:
        covered = F.exists(F.col(to), lambda b: (b["start"] <= s["start"]) & (s["end"] <= b["end"]))
        return ~covered & ~s["found"].rlike(known)

    strong = [
        F.filter(F.filter(_matches(text, c.kind, i, c.pattern), unknown), _at_least(c, known))
        for i, c in enumerate(classes, len(PATTERNS))]
    return docs.withColumn(to, F.array_sort(F.concat(F.col(to), *strong)))


def _at_least(cls: CharacterClass, known: str):
    """Whether a part of the candidate beside its placeholders is neither known nor of low entropy."""
    word = rf"(?i)(?<![a-z0-9])[a-z0-9]*(?:{PLACEHOLDER})[a-z0-9]*"

    def strong(s: Column) -> Column:
        parts = F.when(s["found"].rlike(f"(?i){PLACEHOLDER}"), F.filter(
            F.split(s["found"], word), lambda part: ~part.rlike(known))).otherwise(
            F.array(s["found"]))
        return F.exists(parts, lambda part: peak_entropy(part, cls) >= cls.bits)

    return strong


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text`` and ``secrets`` (see :func:`with_secrets`) for every row, also rows
    without any.

    Null texts count as empty; repeated rows give repeated results; other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
    return with_secrets(texts, "text", "secrets")


def mask_secrets(text: Column, spans: Column, mask: str = MASK) -> Column:
    """The text with every span replaced; overlapping spans give one mask."""
    state = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("out"))

    def cut(acc: Column, s: Column) -> Column:
        plain = F.substring(text, (acc["at"] + 1).cast("int"),
                            (s["start"] - acc["at"]).cast("int"))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.when(
            s["start"] >= acc["at"], F.concat(acc["out"], F.array(plain, F.lit(mask))))
            .otherwise(acc["out"]).alias("out"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, state, cut, lambda acc: F.concat(
            F.array_join(acc["out"], ""), F.substring(text, (acc["at"] + 1).cast("int"),
                                                      F.length(text)))))
