"""Near-duplicate detection by 64-bit SimHash fingerprints.

A fingerprint's bits are the majority bits of the hashes of all word shingles. Fingerprints that
differ in few bits are found by the pigeonring principle: cut the 64 bits into segments on a ring;
if two fingerprints differ in at most ``max_bits`` bits, then from some segment on, every chain of
consecutive segments has no more differing bits than its proportional share of ``max_bits``. The
part of the chain whose share is below one bit must be equal and serves as join key; the longer
chains are checked before the full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemart.llm.components import connected_components
from telemart.llm.rows import ROW, numbered, stored, whole_text

BITS = 64
HASH_SEED = 42
#: Segments on the ring. Seven segments and two bits make keys of 27 or 28 bits.
SEGMENTS = 7
#: Groups of more fingerprints under one key are linked through shared neighbours, not in pairs.
PAIR_GROUP = 16
#: Hashes whose bits are counted at once; bounds memory for very long texts.
HASH_BLOCK = 65_536

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def text_fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, repeats included.

    A-Z count as a-z, words are separated by ASCII white space. A text of fewer words has one
    shingle of all its words; a text without words has fingerprint zero.
    """
    words = text.encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, HASH_BLOCK):
        part = words[start:min(start + HASH_BLOCK, count) + shingle_words - 1]
        rows = zip(*(part[i:] for i in range(min(shingle_words, len(words)))), strict=False)
        hashes = np.array([digest(b" ".join(r), HASH_SEED) for r in rows], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The SimHash as a long whose bit pattern is the fingerprint."""

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text)


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def ring_chains(max_bits: int, segments: int = SEGMENTS) -> list[list[tuple[int, int]]]:
    """For each start on the ring, ``(bits allowed, mask)`` of the chains to check, the longest
    chain for each allowance; the first has allowance zero and is the join key."""
    edges = [BITS * i // segments for i in range(segments + 1)]
    masks = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(segments)]
    chains = []
    for start in range(segments):
        mask, longest = 0, {}
        for length in range(1, segments + 1):
            mask |= masks[(start + length - 1) % segments]
            longest[length * max_bits // segments] = _signed(mask)
        chains.append(sorted(longest.items()))
    return chains


def near_links(fingerprints: DataFrame, max_bits: int = 2, pair_group: int = PAIR_GROUP,
               segments: int = SEGMENTS) -> DataFrame:
    """Edges ``(a, b)`` that connect exactly those distinct fingerprints (column ``fingerprint``)
    which chains of pairs within ``max_bits`` bits connect.

    Keys with up to ``pair_group`` fingerprints are joined pair by pair. The fingerprints of larger
    groups are linked through the values within ``max_bits / 2`` bits: two fingerprints share such
    a value exactly if they differ in at most ``max_bits`` bits, and few fingerprints can be that
    close to one value, so the work stays linear in the group's size.
    """
    if max_bits not in (0, 2):
        raise ValueError("max_bits must be 0 or 2: shared neighbours need an even distance")
    if max_bits >= segments:
        raise ValueError("more segments than differing bits are needed")
    chains = ring_chains(max_bits, segments)
    starts = F.array(*[
        F.struct(F.lit(i).alias("start"), F.col("fingerprint").bitwiseAND(c[0][1]).alias("key"))
        for i, c in enumerate(chains)])
    keyed = fingerprints.select("fingerprint", F.explode(starts).alias("s")).select(
        "fingerprint", "s.start", "s.key")
    groups = keyed.groupBy("start", "key").agg(F.count(F.lit(1)).alias("members")).where(
        "members > 1")
    members = stored(keyed.join(groups, ["start", "key"]))

    a = members.where(F.col("members") <= pair_group)
    b = a.select("start", "key", F.col("fingerprint").alias("other"))
    differing = F.col("fingerprint").bitwiseXOR(F.col("other"))
    within = F.lit(False)
    for i, chain in enumerate(chains):
        fits = F.lit(True)
        for allowed, mask in chain[1:]:
            fits = fits & (F.bit_count(differing.bitwiseAND(mask)) <= allowed)
        within = within | ((F.col("start") == i) & fits)
    pairs = (a.join(b, ["start", "key"]).where("fingerprint < other").where(within)
             .where(F.bit_count(differing) <= max_bits)
             .select(F.col("fingerprint").alias("a"), F.col("other").alias("b")))

    crowded = members.where(F.col("members") > pair_group).select("fingerprint").distinct()
    flips = [0] + ([_signed(1 << i) for i in range(BITS)] if max_bits else [])
    near = F.explode(F.array(*[F.col("fingerprint").bitwiseXOR(x) for x in flips]))
    shared = (crowded.select("fingerprint", near.alias("value"))
              .groupBy("value").agg(F.collect_list("fingerprint").alias("close"))
              .where(F.size("close") > 1)
              .select(F.array_min("close").alias("a"), F.explode("close").alias("b"))
              .where("a <> b"))
    return pairs.union(shared).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row: the row's position, ``doc_id``, ``fingerprint`` (long), ``component_id`` (the
    smallest id that links reach, its own included) and ``kept`` (true for one row of each
    component, one with the smallest id).

    Null texts count as empty; texts without words share fingerprint zero and are linked. Repeated
    rows fall into one component. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
    marked = stored(numbered(texts).select(
        ROW, "doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")))
    # One row for each fingerprint, however many documents share it.
    distinct = stored(marked.groupBy("fingerprint").agg(
        F.min("doc_id").alias("least_id"),
        F.coalesce(F.min_by(ROW, "doc_id"), F.min(ROW)).alias("first_row")))
    roots = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint",
                           "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(
        F.min("least_id").alias("component_id"),
        F.coalesce(F.min_by("first_row", "least_id"), F.min("first_row")).alias("kept_row"))
    classes = rooted.join(least, "root").select("fingerprint", "component_id", "kept_row")
    return marked.join(classes, "fingerprint").select(
        ROW, "doc_id", "fingerprint", "component_id",
        (F.col(ROW) == F.col("kept_row")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each component, with all its columns."""
    dropped = near_duplicates(docs, shingle_words, max_bits, id_col, text_col).where("not kept")
    return numbered(docs).join(dropped.select(ROW), ROW, "left_anti").drop(ROW)
