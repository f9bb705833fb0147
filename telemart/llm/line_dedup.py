"""Removal of lines that repeat, exactly or nearly, a line found earlier in the corpus.

Lines are sets of words, similar from a Jaccard index of ``SIMILARITY`` on. An exact set-similarity
join finds them: words are ordered by rarity, and similar lines must share one of the few rarest
words of each (prefix filter). Lengths, the positions of the shared word and a small bit map of each
line rule out nearly all other candidates before the full word sets are compared. The joins ask only
whether a line has a partner, so a line with thousands of variants does not give millions of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemart.llm.rows import ROW, numbered, tabled, whole_text

SIMILARITY = 0.8
#: Word frequencies are kept for this many groups of words; only the order depends on them.
FREQUENCY_SLOTS = 1 << 16
_EPSILON = 1e-9
#: Bytes hashed at once; longer lines and words extend a block.
BLOCK_BYTES = 2_000_000
LINES = ("row long, doc_id long, line int, set_a long, set_b long, size int, map_a long, "
         "map_b long, words array<{}>")
#: Words that only bring lines together need no more than these bits of their hash.
SHORT = np.uint64(0x7FFFFFFF)


def _mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACES = np.isin(np.arange(256), np.frombuffer(b" \t\n\v\f\r", np.uint8))
#: What each byte adds to the hash of its word; white space adds nothing.
_BYTES = np.where(_SPACES, np.uint64(0), _mix(np.arange(1, 257, dtype=np.uint64) * _BASE))


def _cuts(starts: np.ndarray, end: int) -> list[tuple[int, int]]:
    """Ranges from 0 to ``end`` of about ``BLOCK_BYTES`` that begin at one of the sorted starts."""
    later = np.searchsorted(starts, np.arange(BLOCK_BYTES, end, BLOCK_BYTES))
    edges = np.unique([0, *starts[later[later < len(starts)]], end]).tolist()
    return list(zip(edges, edges[1:], strict=False))


def _hash_words(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Polynomial hashes of the words that begin at ``starts``, the first being 0."""
    lengths = np.diff(np.append(starts, len(data)))
    powers = np.cumprod(np.full(lengths.max(), _BASE))
    inside = np.arange(len(data)) - np.repeat(starts, lengths)
    return _mix(np.add.reduceat(_BYTES[data] * powers[inside], starts))


def word_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(text number, line number, word hash)`` arrays with an entry for each word, for blocks of
    whole lines."""
    texts = texts.cast(pa.large_string())
    _, ends, content = texts.buffers()
    if not len(texts) or content is None:
        return
    offsets = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(content, np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    breaks = np.flatnonzero(data == ord("\n")) + 1
    before = np.searchsorted(breaks, offsets, "right")
    for low, high in _cuts(np.union1d(breaks, offsets), len(data)):
        block = data[low:high]
        space = _SPACES[block]
        begins = ~space
        begins[1:] &= space[:-1]
        own = offsets[np.searchsorted(offsets, low):np.searchsorted(offsets, high)] - low
        begins[own] = ~space[own]
        starts = np.flatnonzero(begins)
        if not len(starts):
            continue
        block, places = block[starts[0]:], starts - starts[0]
        words = np.concatenate([
            _hash_words(block[a:b], places[slice(*np.searchsorted(places, [a, b]))] - a)
            for a, b in _cuts(places, len(block))])
        owner = np.searchsorted(offsets, starts + low, "right") - 1
        yield owner, np.searchsorted(breaks, starts + low, "right") - before[owner], words


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(FREQUENCY_SLOTS, np.int64)
    for batch in batches:
        for _, _, words in word_blocks(batch.column("text")):
            slots = (words % np.uint64(FREQUENCY_SLOTS)).astype(np.int64)
            counts += np.bincount(slots, minlength=FREQUENCY_SLOTS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])


def _describe_lines(rarity: np.ndarray, similarity: float, whole_sets: bool):
    """Rows of ``LINES`` for lines with words, rarest first: the whole set, or short hashes of the prefix.
    ``rarity`` has the place of each group of words in the order of frequency."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(ROW).to_numpy()
            ids = batch.column("doc_id")
            for owner, line, word in word_blocks(batch.column("text")):
                new_line = np.append(True, (owner[1:] != owner[:-1]) | (line[1:] != line[:-1]))
                number = np.cumsum(new_line).astype(np.uint64)
                rank = rarity[(word % np.uint64(FREQUENCY_SLOTS)).astype(np.int64)]
                # By line, rarity, then hash; a block has fewer than 2**21 lines.
                order = np.argsort(number << np.uint64(43) | rank << np.uint64(27)
                                   | word >> np.uint64(37))
                word, number = word[order], number[order]
                distinct = np.append(True, (number[1:] != number[:-1]) | (word[1:] != word[:-1]))
                word, number = word[distinct], number[distinct]
                owner, line = owner[new_line], line[new_line]
                at = np.flatnonzero(np.append(True, number[1:] != number[:-1]))
                size = np.diff(np.append(at, len(word)))
                keep = size if whole_sets else size - np.ceil(
                    similarity * size - _EPSILON).astype(np.int64) + 1
                inside = np.arange(len(word)) - np.repeat(at, size) < np.repeat(keep, size)
                # A bit flips for each word, so sets differ in at least as many words as bits.
                bits = np.uint64(1) << (word >> np.uint64(57) & np.uint64(63))
                upper = (word >> np.uint64(56) & np.uint64(1)).astype(bool)
                sums = [np.add.reduceat(word, at), np.bitwise_xor.reduceat(_mix(word), at)]
                maps = [np.bitwise_xor.reduceat(np.where(half, bits, np.uint64(0)), at)
                        for half in (upper, ~upper)]
                kept = word[inside].view(np.int64) if whole_sets else (
                    word[inside] & SHORT).astype(np.int32)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(keep)), pa.int32()), pa.array(kept))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[owner]), ids.take(pa.array(owner)).cast(pa.int64()),
                     pa.array(line, pa.int32()), *(pa.array(s.view(np.int64)) for s in sums),
                     pa.array(size, pa.int32()), *(pa.array(m.view(np.int64)) for m in maps),
                     lists],
                    ["row", "doc_id", "line", "set_a", "set_b", "size", "map_a", "map_b", "words"])

    return run


def _enough(overlap: Column, sizes: Column, similarity: float) -> Column:
    """Whether an overlap makes two sets of that total size similar."""
    return overlap * (1 + similarity) >= sizes * similarity - _EPSILON


def _with_partner(sets: DataFrame, similarity: float) -> DataFrame:
    """``set_a`` of the sets (``words`` being prefixes) that pass all filters with some other set,
    and ``shared``, the prefix words under which they do; the other set has the same words there.
    """
    rows = sets.select("set_a", "size", "map_a", "map_b",
                       F.posexplode("words").alias("place", "word"))
    x, y = rows.alias("x"), rows.alias("y")
    sizes = F.col("x.size") + F.col("y.size")
    differing = sum(F.bit_count(F.col(f"x.{m}").bitwiseXOR(F.col(f"y.{m}")))
                    for m in ("map_a", "map_b"))
    after = F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place"))
    return x.join(y, (F.col("x.word") == F.col("y.word")) & (F.col("x.set_a") != F.col("y.set_a"))
                  & _enough(F.least("x.size", "y.size"), sizes, similarity)
                  & _enough(after, sizes, similarity)
                  & _enough((sizes - differing) / 2, sizes, similarity), "left_semi").groupBy(
        "set_a").agg(F.collect_set("word").alias("shared"))


def _near_earlier(sets: DataFrame, similarity: float) -> DataFrame:
    """``row`` and ``line`` of the sets' first lines, for sets (``words`` being whole) that are
    similar to a set with an earlier first line.

    Short words only bring sets together; whether they are similar follows from whole hashes.
    """
    # Both sides of the join need the same columns, so one shuffle serves both.
    rows = sets.select("first", "size", "words", F.explode("shared").alias("word"))
    x, y = rows.alias("x"), rows.alias("y")
    sizes = F.col("x.size") + F.col("y.size")
    return x.join(y, (F.col("x.word") == F.col("y.word")) & (F.col("y.first") < F.col("x.first"))
                  & _enough(F.least("x.size", "y.size"), sizes, similarity)
                  & _enough(F.size(F.array_intersect("x.words", "y.words")), sizes, similarity),
                  "left_semi").select("first.row", "first.line").distinct()


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """For each row: its position, ``doc_id``, ``n_lines`` and ``removed``, the sorted numbers (from
    0) of the lines that have an equal or similar line earlier in the corpus.

    Earlier means a smaller id (null first), then an earlier row, then an earlier line. Lines without
    words are never removed; null texts are one such line. A removed line still removes later ones.
    Words are separated by ASCII white space and compared as they are, by 64-bit hashes.
    """
    texts = numbered(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                                 whole_text(text_col).alias("text")))
    counts = texts.select("text").mapInArrow(_count_words, "slot long, n long").groupBy(
        "slot").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(FREQUENCY_SLOTS, np.int64)
    frequency[counts["slot"].to_numpy()] = counts["n"].to_numpy()
    rarity = np.argsort(np.argsort(frequency, kind="stable")).astype(np.uint64)

    # Read twice and hashed anew each time: stored, the lines would take more room than the texts.
    lines = texts.mapInArrow(_describe_lines(rarity, similarity, False), LINES.format("int"))
    first = F.min(F.struct("doc_id", "row", "line", "size", "map_a", "map_b", "words"))
    sets = tabled(lines.groupBy("set_a", "set_b").agg(first.alias("s"), F.count("*").alias("n"))
                  .select("set_a", "set_b", "s.*", "n"))
    place = F.struct("doc_id", "row", "line").alias("first")
    likely = tabled(sets.join(_with_partner(sets, similarity), "set_a").select(
        "row", "line", place, "shared"))

    owners = likely.select(F.col("row").alias(ROW)).distinct()
    whole = (texts.join(owners, ROW, "left_semi")
             .mapInArrow(_describe_lines(rarity, similarity, True), LINES.format("long"))
             .select("row", "line", "size", "words")
             .join(likely, ["row", "line"]))
    near = tabled(_near_earlier(tabled(whole), similarity)).withColumn("near", F.lit(True))

    # Only sets with several lines or an earlier similar set remove anything.
    known = sets.select("set_a", "set_b", "n", place, "row", "line").join(
        near, ["row", "line"], "left").where("n > 1 or near").drop("row", "line")
    here = F.struct("doc_id", "row", "line")
    removed = lines.select("row", "doc_id", "line", "set_a", "set_b").join(
        known, ["set_a", "set_b"]).where(F.col("near").isNotNull() | (here != F.col("first")))
    by_row = removed.groupBy(F.col("row").alias(ROW)).agg(
        F.sort_array(F.collect_list("line")).alias("removed"))
    return texts.select(ROW, "doc_id", (F.length("text") - F.length(
        F.replace("text", F.lit("\n"), F.lit(""))) + 1).alias("n_lines")).join(
        by_row, ROW, "left").withColumn(
        "removed", F.coalesce("removed", F.array().cast("array<int>")))


def drop_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """All rows and columns, the texts without their repeated lines."""
    found = repeated_lines(docs, similarity, id_col, text_col).select(ROW, "removed")
    lines = F.filter(F.split(text_col, "\n", -1), lambda _, i: ~F.array_contains("removed", i))
    return numbered(docs).join(found, ROW).withColumn(
        text_col, F.when(F.size("removed") > 0, F.array_join(lines, "\n")).otherwise(
            F.col(text_col))).select(*docs.columns)
