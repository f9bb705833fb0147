"""Phrases whose words occur together far more often than alone, mined from a whole corpus.

Words get ids by frequency. The pairs of neighbouring ids then fall into square tiles: the few tiles of
frequent words are dense and counted by direct addressing, all others are counted as sorted coordinates.
Frequent pairs are ranked in turn and become the first half of longer phrases, which are counted in the
same way, one word longer each time.

Texts are read in blocks. A block asks for the ids of its distinct words and pairs only, and the counts
of several blocks are merged a few at a time, so that no task has to hold what all blocks say about a
frequent pair.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemart.llm.rows import (pack, pack_sorted, tabled, unpack, unpack_sorted,
                                with_running_total)

LEAST = 10
MOST_WORDS = 3
COVERED_PERCENT = 50
BEST = 2000
#: Characters that part phrases. Each is replaced by ``BREAK``, which therefore is never a word.
BREAKS = ".,;:!?\n\x0b\f\r"
BREAK = b"."
_NORMAL = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + BREAKS.encode(),
                          b"abcdefghijklmnopqrstuvwxyz " + BREAK * len(BREAKS))
#: Bytes of text in a block, and split into words at once.
BLOCK, SLICE = 1 << 24, 1 << 20
#: A tile has ``SIDE`` ids each way; ``GRID`` tiles each way may be dense.
SIDE, GRID = 512, 16
#: Words or pairs of the corpus for each part that is merged by itself.
PART_TOKENS = 1 << 22
#: Blocks whose counts are merged at once.
FAN_IN = 32
COUNTS = "part int, block long, keys binary, n binary"


def _parts_of(text: bytes) -> Iterator[bytes]:
    """The text, cut at breaks into parts of at most ``BLOCK`` bytes where it has them."""
    at = 0
    while len(text) - at > BLOCK:
        end = text.rfind(BREAK, at, at + BLOCK)
        end = text.find(BREAK, at + BLOCK) if end <= at else end
        if end < 0:
            break
        yield text[at:end]
        at = end
    yield text[at:]


def _split(texts: list[bytes]) -> pa.DictionaryArray:
    """The words of normalised texts in order, with a break after each text."""
    data, at, slices = b" . ".join([*texts, b""]).replace(BREAK, b" . "), 0, []
    while at < len(data):
        end = data.find(b" ", at + SLICE)
        end = len(data) if end < 0 else end
        slices.append(pa.array(data[at:end].split(), pa.binary()).dictionary_encode())
        at = end
    return pa.chunked_array(slices).unify_dictionaries().combine_chunks()


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(lang, text)`` -> blocks of texts of one language: their distinct words with counts, and the
    text as numbers of these words."""
    texts, sizes = defaultdict(list), defaultdict(int)
    number = TaskContext.get().partitionId() << 33

    def close(lang: str) -> pa.RecordBatch:
        nonlocal number
        found = _split(texts.pop(lang))
        sizes.pop(lang)
        codes = found.indices.to_numpy()
        n = np.bincount(codes, minlength=len(found.dictionary))
        number += 1
        words = pa.ListArray.from_arrays(
            pa.array([0, len(n)], pa.int32()), found.dictionary.cast(pa.string()))
        return pa.RecordBatch.from_arrays(
            [pa.array([lang]), pa.array([number]), words, pa.array([n], pa.list_(pa.int64())),
             pa.array([pack(codes)])], ["lang", "block", "words", "n", "codes"])

    for batch in batches:
        for lang, whole in zip(*batch.columns, strict=True):
            lang = lang.as_py()
            for text in _parts_of(whole.as_py().encode().translate(_NORMAL)):
                texts[lang].append(text)
                sizes[lang] += len(text) + 1
                if sum(sizes.values()) >= BLOCK:
                    yield close(max(sizes, key=sizes.get))
    for lang in list(texts):
        yield close(lang)


def _word_ids(words: pa.Table, block: pa.Table) -> pa.Table:
    """``(at, id)`` of a block's words and the block -> its text as ids from 1 on, 0 for breaks and rare
    words. Single words are the first units."""
    codes = unpack(block["codes"][0].as_py())
    ids = np.zeros(codes.max(initial=-1) + 1, np.int64)
    ids[words["at"].to_numpy()] = words["id"].to_numpy() + 1
    return pa.table({"block": block["block"], "words": [pack(ids[codes])],
                     "units": pa.nulls(1, pa.binary())})


def _word_and_unit_ids(words: bytes, units: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a block's words and units by place, -1 where there is none."""
    own = unpack(words) - 1
    return own, own if units is None else unpack(units) - 1


def count_pairs(first: np.ndarray, second: np.ndarray, width: int
                ) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys ``first * width + second`` and how often each occurs."""
    frequent = (first < GRID * SIDE) & (second < GRID * SIDE)
    a, b = first[frequent], second[frequent]
    tile = (a // SIDE * GRID + b // SIDE).astype(np.uint8)
    order, n = np.argsort(tile, kind="stable"), np.bincount(tile, minlength=GRID * GRID)
    found, sparse = [], [first[~frequent] * width + second[~frequent]]
    for number, part in enumerate(np.split(order, np.cumsum(n)[:-1])):
        if len(part) < SIDE * SIDE // 8:
            sparse.append(a[part] * width + b[part])
            continue
        cells = np.bincount(a[part] % SIDE * SIDE + b[part] % SIDE)
        own = np.flatnonzero(cells)
        found.append(((number // GRID * SIDE + own // SIDE) * width
                      + number % GRID * SIDE + own % SIDE, cells[own]))
    found.append(np.unique(np.concatenate(sparse), return_counts=True))
    keys, counts = (np.concatenate(x) for x in zip(*found, strict=True))
    return keys, counts


def _count_blocks(length: int, width: int, parts: int):
    """Blocks -> how often each phrase of ``length - 1`` words (a unit) is followed by each word, in
    rows of ``COUNTS``. Only units that are followed by another unit can be part of a frequent phrase.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words, units in zip(*(batch.column(i).to_pylist() for i in range(3)),
                                           strict=True):
                words, units = _word_and_unit_ids(words, units)
                last = max(0, len(words) - length + 1)
                first, second = units[:last], words[length - 1:]
                real = (first >= 0) & (units[1:last + 1] >= 0)
                keys, n = count_pairs(first[real], second[real], width)
                tile = keys // width // SIDE * 1_000_003 + keys % width // SIDE
                part = (tile * 2_654_435_761 >> 12) % parts
                order = np.lexsort((keys, part))
                own, since = np.unique(part[order], return_index=True)
                split = [[packed(x) for x in np.split(v[order], since[1:])]
                         for v, packed in ((keys, pack_sorted), (n, pack))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own, pa.int32()), pa.array(np.full(len(own), block)),
                     *(pa.array(x[:len(own)], pa.binary()) for x in split)],
                    ["part", "block", "keys", "n"])

    return run


def _joined(column: pa.ChunkedArray, unpack=unpack_sorted) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *(unpack(x.as_py()) for x in column)])


def _sum_keys(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys, n = _joined(table["keys"]), _joined(table["n"], unpack)
    order = np.argsort(keys, kind="stable")
    keys, n = keys[order], n[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(n, first) if len(n) else n


def _merge(group: tuple, table: pa.Table) -> pa.Table:
    keys, n = _sum_keys(table)
    return pa.table({"part": pa.array([group[0].as_py()], pa.int32()), "block": [group[1].as_py()],
                     "keys": [pack_sorted(keys)], "n": [pack(n)]})


def _frequent(counts: DataFrame, blocks: int, least: int) -> DataFrame:
    """Rows of ``COUNTS`` from so many blocks -> ``part``, ``key`` and ``n`` of the frequent keys."""
    while blocks > FAN_IN:
        blocks = -(-blocks // FAN_IN)
        counts = counts.withColumn("block", F.pmod(F.xxhash64("block"), F.lit(blocks))).groupBy(
            "part", "block").applyInArrow(_merge, COUNTS)

    def select(group: tuple, table: pa.Table) -> pa.Table:
        keys, n = _sum_keys(table)
        keys, n = keys[n >= least], n[n >= least]
        return pa.table({"part": np.full(len(keys), group[0].as_py(), np.int32), "key": keys, "n": n})

    return counts.groupBy("part").applyInArrow(select, "part int, key long, n long")


def _ranked(counted: DataFrame) -> DataFrame:
    """Adds ``id``, the place by falling ``n``; the result is stored."""
    ordered = counted.orderBy(F.desc("n"), *[c for c in counted.columns if c != "n"])
    return with_running_total(ordered.withColumn("one", F.lit(1).cast("long")), "one", "id").drop(
        "one")


def _with_units(sequences: DataFrame, counts: DataFrame, found: DataFrame, length: int,
                width: int) -> DataFrame:
    """Blocks whose units are the frequent phrases of ``length`` words in place of those one shorter.

    Parts that many blocks ask for are shared among several tasks, each with a copy of the answers.
    """
    shares = counts.groupBy("part").agg(F.ceil(
        F.sum(F.octet_length("keys")) / (FAN_IN * PART_TOKENS)).alias("shares"))
    asked = counts.drop("n").join(shares, "part").select(
        "part", F.pmod(F.xxhash64("block"), "shares").alias("share"), "block", "keys")
    answers = found.join(shares, "part").select(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share"),
        "key", "id")

    def answer(asks: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known["key"].to_numpy())
        keys, ids = known["key"].to_numpy()[order], known["id"].to_numpy()[order]
        rows = []
        for one in asks["keys"].to_pylist():
            own = np.isin(keys, unpack_sorted(one), assume_unique=True)
            rows.append((pack_sorted(keys[own]), pack(ids[own])))
        own_keys, own_ids = zip(*rows, strict=True) if rows else ([], [])
        return pa.table({"block": asks["block"], "keys": pa.array(own_keys, pa.binary()),
                         "ids": pa.array(own_ids, pa.binary())})

    answered = asked.groupBy("part", "share").cogroup(answers.groupBy("part", "share")).applyInArrow(
        answer, "block long, keys binary, ids binary")

    def replace(rows: pa.Table, block: pa.Table) -> pa.Table:
        keys, ids = _joined(rows["keys"]), _joined(rows["ids"], unpack)
        order = np.argsort(keys)
        keys, ids = np.append(keys[order], -1), np.append(ids[order], -1)
        words, units = _word_and_unit_ids(block["words"][0].as_py(), block["units"][0].as_py())
        last = max(0, len(words) - length + 1)
        key = np.where((units[:last] >= 0) & (words[length - 1:] >= 0),
                       units[:last] * width + words[length - 1:], -2)
        at = np.searchsorted(keys[:-1], key)
        new = np.zeros(len(words), np.int64)
        new[:last] = np.where(keys[at] == key, ids[at] + 1, 0)
        return pa.table({"block": block["block"], "words": block["words"], "units": [pack(new)]})

    return answered.groupBy("block").cogroup(sequences.groupBy("block")).applyInArrow(
        replace, "block long, words binary, units binary")


def frequent_phrases(texts: DataFrame, least: int = LEAST, most_words: int = MOST_WORDS
                     ) -> tuple[DataFrame, DataFrame]:
    """``(lang, text)``, no nulls -> ``lang``, ``phrase``, ``words`` and ``n`` of every phrase of one to
    ``most_words`` words that occurs at least ``least`` times, and the number of words by ``lang``."""
    blocks = tabled(texts.mapInArrow(
        _to_blocks, "lang string, block long, words array<string>, n array<long>, codes binary"))
    words = blocks.select("lang", "block", F.posexplode(F.arrays_zip("words", "n"))).select(
        "lang", "block", F.col("pos").alias("at"), F.col("col.words").alias("word"),
        F.col("col.n").alias("n")).where(F.col("word") != BREAK.decode())
    totals = tabled(words.groupBy("lang", "word").agg(F.sum("n").alias("n")))
    sizes = totals.groupBy("lang").agg(F.sum("n").alias("tokens"))
    known = _ranked(totals.where(F.col("n") >= least))
    width, number = known.count(), blocks.count()
    parts = max(12, (totals.agg(F.sum("n")).first()[0] or 0) // PART_TOKENS)
    sequences = tabled(words.join(known.select("lang", "word", "id"), ["lang", "word"]).select(
        "block", "at", "id").groupBy("block").cogroup(
        blocks.select("block", "codes").toDF("block", "codes").groupBy("block")).applyInArrow(
        _word_ids, "block long, words binary, units binary"))

    last_words = known.select(F.col("id").alias("last"), F.col("word"))
    level = known.select("id", "lang", F.col("word").alias("phrase"), F.lit(1).alias("words"), "n")
    levels = [level]
    for length in range(2, most_words + 1):
        counts = sequences.mapInArrow(_count_blocks(length, max(width, 1), parts), COUNTS)
        if length < most_words:
            counts = tabled(counts)
        found = _ranked(_frequent(counts, number, least))
        if max(found.count(), 1) * width >= 1 << 62:
            raise ValueError("too many frequent phrases to number; raise `least`")
        shorter = level.select(F.col("id").alias("first"), "lang", F.col("phrase").alias("start"))
        level = found.select(
            "id", "n", F.expr(f"key div {max(width, 1)}").alias("first"),
            (F.col("key") % max(width, 1)).alias("last")).join(shorter, "first").join(
            last_words, "last").select(
            "id", "lang", F.concat_ws(" ", "start", "word").alias("phrase"),
            F.lit(length).alias("words"), "n")
        level = tabled(level)
        levels.append(level)
        if length < most_words:
            sequences = _with_units(sequences, counts, found, length, max(width, 1))
            if length + 1 < most_words:
                sequences = tabled(sequences)
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.union(level)
    return phrases.drop("id"), sizes


def collocations(docs: DataFrame, least: int = LEAST, most_words: int = MOST_WORDS,
                 covered_percent: int = COVERED_PERCENT, best: int = BEST, lang_col: str = "lang",
                 text_col: str = "text") -> DataFrame:
    """The ``best`` phrases of each language by how much more often their parts occur together than
    apart: ``lang``, ``rank``, ``phrase``, ``a`` (occurrences), ``l`` and ``r`` (those of its parts at
    the weakest cut), ``n`` (words of the language) and ``score``, a million times a * a / (l * r).

    A phrase is left out where a longer one accounts for ``covered_percent`` of its occurrences. Null
    texts are empty, a null language is ``und``, repeated rows count as often as they occur, and an
    empty table gives no phrases. Other columns are not read.
    """
    phrases, sizes = frequent_phrases(docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text")), least, most_words)
    word = F.split("phrase", " ")
    longer = phrases.where("words > 1").withColumn("word", word)

    def part(since: int | F.Column, length: F.Column) -> F.Column:
        return F.array_join(F.slice("word", since, length), " ")

    covers = longer.where("words > 2").select("lang", F.explode(F.array(
        part(1, F.col("words") - 1), part(2, F.col("words") - 1))).alias("phrase"), "n").groupBy(
        "lang", "phrase").agg(F.max("n").alias("covered"))
    cuts = longer.select("lang", "phrase", F.col("n").alias("a"), "word", "words", F.explode(
        F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"),
        part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side),
                                        F.col("n").alias(count)), ["lang", side])
    score = F.expr("(cast(1000000 as decimal(7)) * cast(a as decimal(15)) * cast(a as decimal(15)))"
                   " div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    kept = scored.join(covers, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("covered") < covered_percent * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    top = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return top.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r",
        F.col("tokens").alias("n"), "cut.score")
