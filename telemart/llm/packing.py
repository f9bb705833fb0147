"""Packing of tokenised documents into training sequences of one length.

Documents are cut only where they are longer than a sequence. The pieces are packed online by best
fit: of a bounded number of open sequences, the one with the least free space that suffices takes
the piece. A bitset with a bit for each amount of free space finds it in one step; when all are
open and none fits, the fullest closes. Only lengths take part, not texts, so one task packs a
great many documents and few sequences stay unfilled at its end.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemart.llm.bpe import encode_texts
from telemart.llm.rows import stored

SEQUENCE_TOKENS = 1024
END_ID = 2
OPEN_SEQUENCES = 256
PIECES_PER_TASK = 250_000


class OpenSequences:
    """At most ``most`` unfilled sequences of ``size`` tokens, found by their free space."""

    def __init__(self, size: int = SEQUENCE_TOKENS, most: int = OPEN_SEQUENCES):
        self.size, self.most = size, most
        self.free = 0  # bit f: an open sequence has f free tokens
        self.by_free: dict[int, list[int]] = defaultdict(list)
        self.open = self.made = 0

    def _take(self, free: int) -> int:
        stack = self.by_free[free]
        sequence = stack.pop()
        if not stack:
            self.free &= ~(1 << free)
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece and the piece's offset there."""
        fitting = self.free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.size, self.made
            self.made += 1
        left = free - length
        if left:
            if self.open == self.most:
                fullest = (self.free & -self.free).bit_length() - 1
                if left <= fullest:
                    return sequence, self.size - free
                self._take(fullest)
            self.by_free[left].append(sequence)
            self.free |= 1 << left
            self.open += 1
        return sequence, self.size - free


def cut_documents(encoded: DataFrame, size: int = SEQUENCE_TOKENS,
                  end_id: int = END_ID) -> DataFrame:
    """``(doc_id, ids)`` -> ``(doc_id, piece, start, length, ids_crc32)`` with the end token added.
    Of a document longer than ``size``, the first piece takes what is left over."""
    closed = F.concat(F.col("ids"), F.lit(end_id.to_bytes(4, "little")))
    tokens = encoded.select("doc_id", closed.alias("ids"),
                            ((F.length("ids") + 4) / 4).cast("long").alias("n"))
    first = (F.col("n") - 1) % size + 1
    pieces = tokens.withColumn("first", first).select(
        "*", F.explode(F.sequence(F.lit(0), ((F.col("n") - F.col("first")) / size).cast("int")))
        .alias("piece"))
    start = F.when(F.col("piece") == 0, 0).otherwise(F.col("first") + (F.col("piece") - 1) * size)
    length = F.when(F.col("piece") == 0, F.col("first")).otherwise(size)
    return pieces.select(
        "doc_id", "piece", start.cast("long").alias("start"), length.cast("long").alias("length"),
        F.crc32(F.substring(F.col("ids"), (start * 4 + 1).cast("int"), (length * 4).cast("int")))
        .alias("ids_crc32"))


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES,
                per_task: int = PIECES_PER_TASK) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``. ``length`` must be 1 to ``size``."""
    pieces = stored(pieces)
    tasks = -(-pieces.count() // per_task) or 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, base = OpenSequences(size, most_open), TaskContext.get().partitionId() << 40
        for batch in batches:
            places = [bins.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([base + s for s, _ in places], pa.int64()),
                 pa.array([at for _, at in places], pa.int64())],
                [*batch.schema.names, "sequence_id", "offset"])

    # Hashing mixes long and short pieces; sorting makes a repeated task pack alike.
    mixed = pieces.repartition(tasks, "doc_id", "piece").sortWithinPartitions(
        F.xxhash64("doc_id", "piece"), *pieces.columns)
    return mixed.mapInArrow(run, f"{_ddl(pieces)}, sequence_id long, offset long")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def pack_documents(docs: DataFrame, tokenizer_dir: str, size: int = SEQUENCE_TOKENS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Packs every row's whole text: one row for each piece with ``doc_id``, ``piece``, ``start``,
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.

    Null and empty texts are one end token. Repeated rows are packed as often as they occur. An
    empty table gives an empty result; other columns are not read.
    """
    return pack_pieces(cut_documents(encode_texts(docs, tokenizer_dir, id_col, text_col), size),
                       size)
