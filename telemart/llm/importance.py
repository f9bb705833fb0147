"""Importance resampling: draws the documents whose word n-grams look most like a target's.

An n-gram's feature is the CRC-32 of its bytes, reduced to a bucket. Each text is scanned once: its words,
joined by single spaces, give the running CRC after every byte. A CRC is linear over GF(2), so the CRC of
any n-gram is that of the prefix up to its end, with the prefix before it, shifted by the n-gram's length,
cancelled out. The scan goes through many stretches of the bytes side by side and then carries each
stretch's CRC into the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemart.llm.rows import ddl, tabled, with_running_total

BUCKETS = 10_000
MOST_WORDS = 3
LEAST_WORDS = 20
#: Bytes scanned side by side are this far apart; shifts up to it have a table each.
STRETCH = 256
#: Bytes of text handled at once; longer texts are handled whole.
BLOCK = 1 << 22
SPACE = 32
_FULL = np.uint32(0xFFFFFFFF)
#: A-Z in lower case; ASCII characters other than letters and digits part words.
_NORMAL = bytes(b + 32 if 65 <= b < 91 else b if b > 127 or chr(b).isalnum() else SPACE
                for b in range(256))


@lru_cache(maxsize=1)
def _tables() -> np.ndarray:
    """For each distance to ``STRETCH``, what each of a CRC's four bytes becomes by so many more zero
    bytes."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, step >> 1 ^ np.uint32(0xEDB88320), step >> 1)
    shifts = np.empty((STRETCH + 1, 4, 256), np.uint32)
    shifts[0] = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for i in range(STRETCH):
        shifts[i + 1] = step[shifts[i] & 255] ^ shifts[i] >> 8
    return shifts


def _look(tables: np.ndarray, at: np.ndarray | int, crc: np.ndarray) -> np.ndarray:
    """The sum of what the tables that start at ``at`` have for each CRC's bytes."""
    found = tables.take(at + (crc & 255), mode="clip")
    for byte in range(1, 4):
        found ^= tables.take(at + ((crc >> 8 * byte & 255) + 256 * byte), mode="clip")
    return found


def shifted(crc: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Each CRC after ``by`` more zero bytes."""
    tables, crc, left = _tables().reshape(-1), crc.astype(np.int64), by
    while True:
        crc = _look(tables, np.minimum(left, STRETCH) << 10, crc)
        if not len(left) or left.max() <= STRETCH:
            return crc
        left = np.maximum(left - STRETCH, 0)


def running_crcs(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The CRC (from zero, not inverted) of the first ``n`` bytes, for each ``n`` in ``places``."""
    step, lanes = _tables()[1, 0], -(-len(data) // STRETCH) or 1
    padded = np.zeros(lanes * STRETCH, np.uint8)
    padded[:len(data)] = data
    columns = np.ascontiguousarray(padded.reshape(lanes, STRETCH).T)
    local = np.zeros((STRETCH + 1, lanes), np.uint32)  # from the start of each stretch
    for i in range(STRETCH):
        local[i + 1] = step.take(local[i].astype(np.uint8) ^ columns[i], mode="clip")
        local[i + 1] ^= local[i] >> 8
    # Each stretch's CRC carries over to all later ones: to the next, then from two to two, and so on.
    carry, reach = np.append(np.uint32(0), local[-1]), 1
    power = _tables()[STRETCH].reshape(-1)
    while reach < lanes:
        carry[reach:] ^= _look(power, 0, carry[:-reach])
        reach, power = 2 * reach, _look(power, 0, power)
    lane, at = places // STRETCH, places % STRETCH
    own = local.take(at * lanes + np.minimum(lane, lanes - 1))  # 0 at the start of a stretch
    return own ^ shifted(carry[lane], at)


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The normalised texts, a space after each, and the number of words of each."""
    normal = [b" ".join(text.encode().translate(_NORMAL).split()) for text in texts]
    counts = np.array([text.count(b" ") + 1 if text else 0 for text in normal])
    return np.frombuffer(b" ".join(filter(None, normal)) + b" ", np.uint8), counts


def features(texts: list[str], buckets: int = BUCKETS,
             most_words: int = MOST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text number and bucket of every run of one to ``most_words`` consecutive words, and the
    number of words of each text."""
    data, counts = _words(texts)
    ends = np.flatnonzero(data == SPACE)[:counts.sum()]
    starts = np.append(0, ends + 1)[:len(ends)]
    before, after = np.split(running_crcs(data, np.concatenate([starts, ends])), 2)
    owner, found = np.repeat(np.arange(len(texts)), counts), []
    for more in range(min(most_words, len(ends))):
        last = len(ends) - more
        crc = after[more:] ^ shifted(before[:last] ^ 0xFFFFFFFF, ends[more:] - starts[:last]) ^ (
            0xFFFFFFFF)
        inside = owner[more:] == owner[:last]
        found.append((owner[:last][inside], crc[inside] % buckets))
    owners, numbers = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (
        owner, owner)
    return owners, numbers, counts


def _blocks(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of up to about ``BLOCK`` characters together, with the number before them."""
    since, size, block = 0, 0, []
    for text in texts:
        block.append(text.as_py() or "")
        size += len(block[-1])
        if size >= BLOCK:
            yield since, block
            since, size, block = since + len(block), 0, []
    if block:
        yield since, block


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS,
                  most_words: int = MOST_WORDS) -> np.ndarray:
    """How many features of all texts (the frame's only column) fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, block in _blocks(batch.column(0)):
                total += np.bincount(features(block, buckets, most_words)[1], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)],
                                         ["bucket", "n"])

    sums = texts.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(
        F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return counts


def log_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, 1000 times the logarithm of how much likelier it is in the target, with one
    added to every count; rounded down."""
    ratio = (target + 1.0) * (source.sum() + float(len(source))) / (
        (source + 1.0) * (target.sum() + float(len(target))))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def with_weights(docs: DataFrame, text_col: str, gains: np.ndarray,
                 most_words: int = MOST_WORDS) -> DataFrame:
    """The other columns of the frame, with ``n_words``, ``n_features`` and ``weight``, the sum of the
    gains of the text's features."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.int64)] * 3
            for _, block in _blocks(batch.column(at)):
                owners, numbers, words = features(block, len(gains), most_words)
                # Sums of doubles are exact here: gains are whole and small.
                sums = np.bincount(owners, gains[numbers], len(block)).astype(np.int64)
                n = np.bincount(owners, minlength=len(block))
                found = [np.concatenate(x) for x in zip(found, (words, n, sums), strict=True)]
            rest = [i for i in range(batch.num_columns) if i != at]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in rest), *map(pa.array, found)],
                [*(batch.schema.names[i] for i in rest), "n_words", "n_features", "weight"])

    kept = ddl(docs.drop(text_col))
    return docs.mapInArrow(run, f"{kept}, n_words long, n_features long, weight long")


def noise(seed: int, key: Column) -> Column:
    """Gumbel noise times 1000, rounded down; the same for the same key. The highest sums of weight and
    noise are a draw without replacement."""
    digits = F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), key.cast("string")), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def resample(docs: DataFrame, target: DataFrame, percent: int, seed: int = 42,
             least_words: int = LEAST_WORDS, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Draws ``percent`` of the documents with at least ``least_words`` words, the likelier the more
    their features resemble those of the ``target`` texts.

    One row for each document: ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and
    ``rank``, its place in the draw, null if it is not drawn. Null and empty texts have no features.
    Repeated rows are ranked one after another; rows without an id share one noise value. Without
    target texts, rare features weigh more. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    gains = log_gains(bucket_counts(texts.select("text")),
                      bucket_counts(target.select(F.col(text_col).alias("text"))))
    scored = tabled(with_weights(texts, "text", gains).withColumn(
        "score", F.col("weight") + noise(seed, F.col("doc_id"))))
    long = F.col("n_words") >= least_words
    drawn = scored.where(long).count() * percent // 100
    ordered = scored.where(long).orderBy(F.desc("score"), "doc_id").withColumn(
        "one", F.lit(1).cast("long"))
    place = F.col("before") + 1
    ranked = with_running_total(ordered, "one", "before").withColumn(
        "rank", F.when(place <= drawn, place)).drop("one", "before")
    return ranked.unionByName(scored.where(~long), allowMissingColumns=True)
