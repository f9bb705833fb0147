"""Concatenate and cut: all documents as one stream of tokens, cut into training sequences.

The first pass tokenises every text once and stores its ids with the number of tokens before it in its
partition; the partitions' totals then give each document's place in the whole stream. The second pass
cuts the stream at fixed windows. What is left over at the end is cut into powers of two, so that no
sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemart.llm.bpe import encode_texts
from telemart.llm.rows import tabled, with_running_total

WINDOW_TOKENS = 2048
END_ID = 1


def tail_edges(total: int, size: int) -> list[int]:
    """Where the sequences after the last whole window start, but for the first of them."""
    edges, at = [], total - total % size
    while at < total:
        at += 1 << (total - at).bit_length() - 1
        edges.append(at)
    return edges[:-1]


@dataclass
class TokenStream:
    """Stored documents (``doc_id``, ``ids``, ``n``) with ``start``, their place in the stream of
    ``total`` tokens, which is cut every ``size`` tokens."""

    docs: DataFrame
    total: int
    size: int

    def _edges(self) -> Column:
        return F.array(*map(F.lit, tail_edges(self.total, self.size))).cast("array<bigint>")

    def pieces(self) -> DataFrame:
        """A row for each stretch of a document in one sequence: ``doc_id``, ``start`` (tokens of the
        document before it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
        ``offset``, its place in the sequence."""
        first, end = F.col("start"), F.col("start") + F.col("n")
        window = F.expr(f"start div {self.size}")
        inner = F.filter(F.concat(
            F.transform(F.sequence(window, F.expr(f"(start + n - 1) div {self.size}")),
                        lambda w: w * self.size), self._edges()),
            lambda edge: (edge > first) & (edge < end))
        cut = self.docs.withColumn("edges", inner).select(
            "doc_id", "ids", "n", "start", F.explode(F.arrays_zip(
                F.concat(F.array("start"), "edges").alias("since"),
                F.concat("edges", F.array(end)).alias("until"))).alias("at"))
        since, length = F.col("at.since"), F.col("at.until") - F.col("at.since")
        passed = F.filter(self._edges(), lambda edge: edge <= since)
        window = F.expr(f"at.since div {self.size}")
        return cut.select(
            "doc_id", (since - first).alias("start"), length.alias("length"),
            F.crc32(F.substring(F.col("ids"), ((since - first) * 4 + 1).cast("int"),
                                (length * 4).cast("int"))).alias("ids_crc32"),
            F.col("n").alias("doc_tokens"), (window + F.size(passed)).alias("sequence_id"),
            (since - F.greatest(window * self.size, F.array_max(passed))).alias("offset"))

    def sequences(self) -> DataFrame:
        """The training sequences: ``sequence_id`` and ``ids``.

        Tasks cut the stretches of the stream that they read. Sequences that lie in one stretch are
        done; of the others, each stretch gives a boundary record, and only these are shuffled.
        """
        parts = self._records(whole=False).groupBy("sequence_id").agg(F.sort_array(F.collect_list(
            F.struct("offset", F.hex("ids").alias("ids")))).alias("parts"))
        return self._records(whole=True).select("sequence_id", "ids").union(
            parts.select("sequence_id", F.unhex(F.array_join("parts.ids", ""))))

    def _records(self, whole: bool) -> DataFrame:
        size, total = self.size, self.total
        tail = np.array([total - total % size, *tail_edges(total, size), total])

        def cut(start: int, ids: bytes) -> Iterator[tuple[int, int, bytes]]:
            end = start + len(ids) // 4
            windows = np.arange(start // size * size, min(end, tail[0]), size)
            edges = np.unique(np.concatenate([windows, tail[tail < end]]))
            edges = np.append(edges[max(0, np.searchsorted(edges, start, "right") - 1):], end)
            for since, until in zip(edges[:-1], edges[1:], strict=True):
                number = since // size + np.searchsorted(tail[1:], since, "right")
                full = since >= start and (until < end or until % size == 0 or until in tail)
                if full == whole:
                    at = max(since, start)
                    yield number, at - since, ids[(at - start) * 4:(until - start) * 4]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                starts, n = (batch.column(i).to_numpy() for i in (0, 1))
                gaps = np.flatnonzero(starts[1:] != starts[:-1] + n[:-1]) + 1
                ids, found = batch.column(2).to_pylist(), []
                for since, until in zip([0, *gaps], [*gaps, len(ids)], strict=True):
                    if since < until:
                        found += cut(int(starts[since]), b"".join(ids[since:until]))
                numbers, offsets, cuts = zip(*found, strict=True) if found else ([], [], [])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers, pa.int64()), pa.array(offsets, pa.int64()),
                     pa.array(cuts, pa.binary())], ["sequence_id", "offset", "ids"])

        return self.docs.select("start", "n", "ids").mapInArrow(
            run, "sequence_id long, offset long, ids binary")


def concatenate(docs: DataFrame, tokenizer_dir: str, size: int = WINDOW_TOKENS,
                end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> TokenStream:
    """Tokenises every row's whole text, adds ``end_id`` and joins all in one stream.

    Null and empty texts are one end token; repeated rows are taken as often as they occur; an empty
    table gives an empty stream; other columns are not read.
    """
    closed = F.concat(F.col("ids"), F.lit(end_id.to_bytes(4, "little")))
    encoded = encode_texts(docs, tokenizer_dir, id_col, text_col).select(
        "doc_id", closed.alias("ids"), ((F.length("ids") + 4) / 4).cast("long").alias("n"))
    # Stored first: tasks then need memory for one Python process at a time.
    stream = with_running_total(tabled(encoded), "n", "start")
    return TokenStream(stream, stream.agg(F.sum("n")).first()[0] or 0, size)
