"""Exact deduplication of whole texts with counting quotient filters.

Every input partition counts its 64-bit text fingerprints in counting quotient filters. A filter
keeps a fingerprint as a quotient (implied by bit maps) and a remainder in sorted order, so filters
of different partitions merge losslessly. Only fingerprints counted more than once send their texts
on to a comparison of the texts themselves; most of a corpus never leaves its partition.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemart.llm.rows import ROW, numbered, stored, whole_text

#: Fingerprints that one merged filter block holds on average, at most.
BLOCK_ROWS = 100_000
#: Least number of bits that choose the block, so that small inputs also merge in parallel.
MIN_BLOCK_BITS = 5
QUOTIENT_BITS = 12

FILTER_SCHEMA = "block long, occupied binary, run_ends binary, remainders binary, counts binary"


@dataclass
class QuotientFilter:
    """Counts of fingerprints below 2**(quotient bits + remainder bits).

    ``occupied`` has a bit for each quotient in use, ``run_ends`` a bit for each stored remainder
    that is its quotient's last; remainders are sorted within their quotient.
    """

    occupied: bytes
    run_ends: bytes
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray, remainder_bits: int) -> QuotientFilter:
        """From sorted distinct fingerprints and their counts."""
        quotients = (keys >> np.uint64(remainder_bits)).astype(np.int64)
        used = np.zeros(1 << QUOTIENT_BITS, bool)
        used[quotients] = True
        ends = np.append(quotients[1:] != quotients[:-1], True)[:len(keys)]
        return cls(np.packbits(used).tobytes(), np.packbits(ends).tobytes(),
                   keys & np.uint64((1 << remainder_bits) - 1), counts)

    def keys(self, remainder_bits: int) -> np.ndarray:
        """The sorted fingerprints, put together from quotients and remainders."""
        used = np.flatnonzero(np.unpackbits(np.frombuffer(self.occupied, np.uint8)))
        ends = np.unpackbits(np.frombuffer(self.run_ends, np.uint8))[:len(self.remainders)]
        run = np.cumsum(ends) - ends
        return (used[run].astype(np.uint64) << np.uint64(remainder_bits)) | self.remainders

    @staticmethod
    def merge(filters: list[QuotientFilter], remainder_bits: int) -> QuotientFilter:
        """One filter with the summed counts."""
        keys = np.concatenate([f.keys(remainder_bits) for f in filters])
        counts = np.concatenate([f.counts for f in filters])
        order = np.argsort(keys, kind="stable")  # merges runs that are sorted already
        keys, counts = keys[order], counts[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else []
        return QuotientFilter.build(keys[starts], np.add.reduceat(counts, starts), remainder_bits)


def _count_partition(block_bits: int):
    """Fingerprints of a partition -> its filters, one row for each block in use."""
    rest_bits = 64 - block_bits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            new = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            both = np.concatenate([keys, new])
            keys, where = np.unique(both, return_inverse=True)
            weight = np.concatenate([counts, np.ones(len(new), np.int64)])
            counts = np.bincount(where, weight, len(keys)).astype(np.int64)
        blocks = (keys >> np.uint64(rest_bits)).astype(np.int64)
        for block in np.unique(blocks):
            own = slice(*np.searchsorted(blocks, [block, block + 1]))
            f = QuotientFilter.build(keys[own] & np.uint64((1 << rest_bits) - 1), counts[own],
                                     rest_bits - QUOTIENT_BITS)
            yield _filter_row(block, f)

    return run


def _filter_row(block: int, f: QuotientFilter) -> pa.RecordBatch:
    values = [[int(block)], [f.occupied], [f.run_ends], [f.remainders.tobytes()],
              [f.counts.tobytes()]]
    types = [pa.int64(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types, strict=True)],
                                      ["block", "occupied", "run_ends", "remainders", "counts"])


def _merge_blocks(block_bits: int):
    """Filters sorted by block -> fingerprints counted more than once."""
    rest_bits = 64 - block_bits
    remainder_bits = rest_bits - QUOTIENT_BITS

    def repeated(block: int, f: QuotientFilter) -> pa.RecordBatch:
        keys = f.keys(remainder_bits)[f.counts > 1] | np.uint64(block << rest_bits)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], ["fingerprint"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, merged = None, None
        for batch in batches:
            for row in batch.to_pylist():
                f = QuotientFilter(row["occupied"], row["run_ends"],
                                   np.frombuffer(row["remainders"], np.uint64),
                                   np.frombuffer(row["counts"], np.int64))
                if row["block"] == current:
                    merged = QuotientFilter.merge([merged, f], remainder_bits)
                    continue
                if merged is not None:
                    yield repeated(current, merged)
                current, merged = row["block"], f
        if merged is not None:
            yield repeated(current, merged)

    return run


def repeated_fingerprints(fingerprints: DataFrame, rows: int) -> DataFrame:
    """The values of a long column that occur more than once. ``rows`` sizes the filter blocks."""
    block_bits = max(MIN_BLOCK_BITS, math.ceil(math.log2(max(1, rows) / BLOCK_ROWS)))
    filters = fingerprints.mapInArrow(_count_partition(block_bits), FILTER_SCHEMA)
    return (filters.repartition("block").sortWithinPartitions("block")
            .mapInArrow(_merge_blocks(block_bits), "fingerprint long"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row: which row of its group of equal texts stays.

    Columns: the row's position, ``doc_id``, ``keep_id`` (largest id of the group), ``group_size``,
    ``kept`` and ``text_sha256``. Null texts count as empty texts; all empty texts are equal. Of
    repeated rows with the kept id, exactly one is kept; a group without any id keeps one row. An
    empty table gives an empty result; other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
    keyed = stored(numbered(texts).select(
        ROW, "doc_id", F.xxhash64("text").alias("fingerprint"),
        F.sha2("text", 256).alias("text_sha256")))
    repeated = repeated_fingerprints(keyed.select("fingerprint"), keyed.count())

    # Equal texts meet in a partial aggregate before the shuffle, however many copies there are.
    equal = (texts.withColumn("fingerprint", F.xxhash64("text"))
             .join(repeated, "fingerprint", "left_semi")
             .groupBy("text").agg(F.count(F.lit(1)).alias("group_size"))
             .where("group_size > 1")
             .select(F.sha2("text", 256).alias("text_sha256"), "group_size"))
    last = keyed.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"),
        F.coalesce(F.max_by(ROW, "doc_id"), F.max(ROW)).alias("keep_row"))
    groups = last.join(equal, "text_sha256")
    return keyed.join(groups, "text_sha256", "left").select(
        ROW, "doc_id",
        F.when(F.col("keep_row").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
        .alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col(ROW) == F.col("keep_row"), F.lit(True)).alias("kept"),
        "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """The rows that stay, with all their columns."""
    dropped = exact_duplicates(docs, id_col, text_col).where("not kept").select(ROW)
    return numbered(docs).join(dropped, ROW, "left_anti").drop(ROW)
