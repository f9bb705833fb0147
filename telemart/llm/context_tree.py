"""Code length of texts under a byte model by context-tree weighting, and a word unigram baseline.

A byte is eight binary decisions. For each decision and each context of zero to ``DEPTH`` preceding
bytes, the corpus gives two counts and thus a Krichevsky-Trofimov estimate. Context-tree weighting
mixes the estimates of all depths; how much each depth weighs follows from how well it and the
deeper ones code the corpus.

The tree keeps every context of the corpus and is never in one place. Texts are taken in blocks; each
block gives its distinct grams (a byte and its context), dealt out by the nearest ``SPLIT + 1`` bytes
of context, so that a task has whole branches. Only the contexts of up to ``SPLIT`` bytes, of which
there are few in any corpus, go to every task. The probabilities then return to the blocks that asked
for them. A context that the corpus lacks is coded like the longest part of it that the corpus has.
Words are counted and looked up in the same way, by the blocks' distinct words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemart.llm.line_dedup import word_blocks
from telemart.llm.rows import (ROW, numbered, pack, pack_sorted, packed_length, tabled, unpack,
                                unpack_sorted, whole_text)

DEPTH = 5
#: Contexts up to this length are known to all tasks.
SPLIT = 2
#: Stands for the end of a text; never part of UTF-8.
END = 255
#: Bytes handled at once.
BLOCK = 1 << 21
#: Bytes of text in a block, and for each task that holds branches, on average.
TEXT_BLOCK = 1 << 24
COUNTS = "part int, block long, grams binary, n binary"
#: Bits of a word's hash that stand for it.
WORD_BITS = np.uint64((1 << 62) - 1)


def _words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(text number, word)`` arrays; words are hashes without regard to the case of A-Z."""
    for owner, _, word in word_blocks(pc.ascii_lower(texts)):
        yield owner, (word & WORD_BITS).astype(np.int64)


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(text number, gram)`` arrays of up to about ``BLOCK`` bytes. A gram holds a byte in its
    lowest eight bits and the ``DEPTH`` bytes before it above, the nearest one lowest."""
    owners, grams, size = [], [], 0
    for number, text in enumerate(texts):
        data = np.frombuffer(text.as_py().encode("utf-8", "replace"), np.uint8)
        data = np.concatenate([np.zeros(DEPTH, np.uint8), data, np.full(1, END, np.uint8)])
        for start in range(0, len(data) - DEPTH, BLOCK):
            part = data[start:start + BLOCK + DEPTH].astype(np.int64)
            n = len(part) - DEPTH
            grams.append(sum(part[i:i + n] << 8 * (DEPTH - i) for i in range(DEPTH + 1)))
            owners.append(np.full(n, number))
            size += n
            if size >= BLOCK:
                yield np.concatenate(owners), np.concatenate(grams)
                owners, grams, size = [], [], 0
    if size:
        yield np.concatenate(owners), np.concatenate(grams)


def _in_parts(block: int, grams: np.ndarray, n: np.ndarray, parts: int) -> pa.RecordBatch:
    """Rows of ``COUNTS``, one for each part that has some of the block's grams."""
    nearest = grams >> 8 & (1 << 8 * (SPLIT + 1)) - 1
    part = (nearest * 2654435761 >> 12) % parts
    order = np.argsort(part, kind="stable")
    own, starts = np.unique(part[order], return_index=True)
    split = [[packed(x) for x in np.split(values[order], starts[1:])]
             for values, packed in ((grams, pack_sorted), (n, pack))]
    return pa.RecordBatch.from_arrays(
        [pa.array(own, pa.int32()), pa.array(np.full(len(own), block), pa.int64()),
         *(pa.array(x, pa.binary()) for x in split)], ["part", "block", "grams", "n"])


def _count(keys_of, parts: int):
    """``(block, learns, text)`` -> the distinct grams or words of each block, and how often the texts
    that ``learns`` selects have them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, keys, counts = None, np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            blocks = batch.column(0).to_numpy()
            learns = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            cuts = np.flatnonzero(np.diff(blocks, prepend=-1, append=-1))
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                if blocks[start] != block:
                    if block is not None:
                        yield _in_parts(block, keys, counts, parts)
                    block, keys, counts = blocks[start], keys[:0], counts[:0]
                for owners, grams in keys_of(batch.column(2).slice(start, end - start)):
                    new, n = np.unique(grams << 1 | learns[start:end][owners], return_counts=True)
                    keys, where = np.unique(np.concatenate([keys, new >> 1]), return_inverse=True)
                    counts = np.bincount(where, np.concatenate([counts, n * (new & 1)])).astype(
                        np.int64)
        if block is not None:
            yield _in_parts(block, keys, counts, parts)

    return run


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving the argument up by eight."""
    shift = sum(np.log(x + i) for i in range(8))
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (
        360 * y ** 3) + 1 / (1260 * y ** 5) - shift


#: Logarithms of the gamma function at n + 1/2 and at n + 1 for small n.
_GAMMAS = {shift: _log_gamma(np.arange(1 << 12) + shift) for shift in (0.5, 1.0)}


def _log_gamma_from(n: np.ndarray, shift: float) -> np.ndarray:
    known = _GAMMAS[shift]
    out, large = known[np.minimum(n, len(known) - 1)], n >= len(known)
    out[large] = _log_gamma(n[large] + shift)
    return out


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural logarithm of the Krichevsky-Trofimov probability of a bit sequence."""
    return (_log_gamma_from(zeros, 0.5) + _log_gamma_from(ones, 0.5)
            - _log_gamma_from(zeros + ones, 1.0) - np.log(np.pi))


class Nodes:
    """Nodes of one depth. A key has the decision in its highest bits and then the context, the
    nearest byte first, so dropping the last byte gives the parent. Keys are sorted."""

    def __init__(self, key: np.ndarray, zeros: np.ndarray, ones: np.ndarray,
                 deeper: np.ndarray | None = None):
        """``deeper`` is the log probability under the children together; leaves have none."""
        self.key, self.zeros, self.ones = key, zeros, ones
        own = log_estimate(zeros, ones)
        self.weighted = own if deeper is None else np.logaddexp(own, deeper) - np.log(2)
        self.share = 1.0 if deeper is None else np.exp(own - np.log(2) - self.weighted)

    def sums(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each node's parent, as a position, and what :class:`Nodes` takes for the parents."""
        key = self.key >> 8
        new = np.append(True, key[1:] != key[:-1])[:len(key)]
        at = np.flatnonzero(new)
        return np.cumsum(new) - 1, [key[at], *(np.add.reduceat(x, at) for x in (
            self.zeros, self.ones, self.weighted))]

    def mix(self, mixed: np.ndarray, left: np.ndarray, final: np.ndarray) -> list[np.ndarray]:
        """From the parents' values to the nodes' own: the probability of a one as far as it is
        mixed, the weight left for deeper nodes, and the probability if there are none."""
        seen = self.zeros + self.ones
        one = (self.ones + 0.5) / (seen + 1)
        return [mixed + left * self.share * one, left * (1 - self.share),
                np.where(seen > 0, mixed + left * one, final)]


def _climb(nodes: Nodes, steps: int) -> tuple[list[Nodes], list[np.ndarray], list[np.ndarray]]:
    """The nodes and their ancestors of the next depths, the parents' positions of each, and the sums
    for the depth above."""
    found, places = [nodes], []
    for step in range(steps + 1):
        place, sums = found[-1].sums()
        places.append(place)
        if step < steps:
            found.append(Nodes(*sums))
    return found, places, sums


def _branches(grams: np.ndarray, n: np.ndarray):
    """For each of a byte's decisions: the bit, the grams' leaves and what :func:`_climb` gives."""
    context = sum((grams >> 8 * (i + 1) & 255) << 8 * (DEPTH - 1 - i) for i in range(DEPTH))
    for level in range(8):
        bit = grams >> (7 - level) & 1
        decision = 1 << level | (grams & 255) >> (8 - level)
        key, leaf = np.unique(decision << 8 * DEPTH | context, return_inverse=True)
        ones = np.bincount(leaf, n * bit).astype(np.int64)
        zeros = np.bincount(leaf, n).astype(np.int64) - ones
        yield bit, leaf, _climb(Nodes(key, zeros, ones), DEPTH - SPLIT - 1)


def _part(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct grams of a part, their counts, and where each block's grams are among them."""
    grams, n = (np.concatenate([unpacked(x.as_py()) for x in rows[c]])
                for c, unpacked in (("grams", unpack_sorted), ("n", unpack)))
    distinct, where = np.unique(grams, return_inverse=True)
    return distinct, np.bincount(where, n).astype(np.int64), where


def _sum_branches(rows: pa.Table) -> pa.Table:
    grams, n, _ = _part(rows)
    sums = zip(*(climbed[2] for _, _, climbed in _branches(grams, n)), strict=True)
    return pa.table([np.concatenate(x) for x in sums], ["key", "zeros", "ones", "deeper"])


def _by_block(rows: pa.Table, values: np.ndarray, kind: str) -> pa.Table:
    """The rows with the values of their grams or words in place of the counts."""
    ends = np.cumsum([packed_length(x.as_py()) for x in rows["grams"]])
    split = pa.array([x.tobytes() for x in np.split(values.astype(kind), ends[:-1])], pa.binary())
    return pa.table([rows["block"], rows["grams"], split], ["block", "grams", "logs"])


def _score_grams(trunk, kind: str):
    """``trunk`` has the keys of depth ``SPLIT`` and their values from :meth:`Nodes.mix`."""
    def run(rows: pa.Table) -> pa.Table:
        key, *values = trunk.value
        grams, n, where = _part(rows)
        logs = np.zeros(len(grams))
        for bit, leaf, (nodes, places, sums) in _branches(grams, n):
            at = np.searchsorted(key, sums[0])
            state = [x[at] for x in values]
            for own, place in zip(reversed(nodes), reversed(places), strict=True):
                state = own.mix(*(x[place] for x in state))
            one = state[2][leaf]
            logs += np.log10(np.where(bit, one, 1 - one))
        return _by_block(rows, logs[where], kind)

    return run


def gram_scores(counts: DataFrame, kind: str = "<f4") -> DataFrame:
    """Rows of ``COUNTS`` -> ``block``, ``grams`` and ``logs``, log10 of each gram's last byte given
    the bytes before it, as numbers of the given kind."""
    sums = counts.groupBy("part").applyInArrow(
        _sum_branches, "key long, zeros long, ones long, deeper double").groupBy("key").agg(
        *[F.sum(c).alias(c) for c in ("zeros", "ones", "deeper")]).toArrow().sort_by("key")
    nodes, places, _ = _climb(Nodes(*(sums[c].to_numpy() for c in sums.column_names)), SPLIT)
    state = [np.full(len(nodes[-1].key), x) for x in (0.0, 1.0, 0.5)]
    for own, place in zip(reversed(nodes), [slice(None), *reversed(places[:-1])], strict=True):
        state = own.mix(*(x[place] for x in state))
    trunk = counts.sparkSession.sparkContext.broadcast((nodes[0].key, *state))
    return counts.groupBy("part").applyInArrow(
        _score_grams(trunk, kind), "block long, grams binary, logs binary")


@dataclass
class ContextTree:
    """The grams of a corpus by block, as rows of ``COUNTS``, in so many parts."""

    counts: DataFrame
    parts: int

    def log10_probability(self, grams: np.ndarray) -> np.ndarray:
        """log10 of each gram's last byte given the bytes before it, for a few grams."""
        distinct, where = np.unique(grams, return_inverse=True)
        asked = pa.Table.from_batches([_in_parts(-1, distinct, distinct * 0, self.parts)])
        rows = self.counts.sparkSession.createDataFrame(asked, COUNTS)
        found = gram_scores(self.counts.union(rows), "<f8").where("block = -1").toArrow()
        keys, logs = _joined(found, "<f8")
        return logs[np.searchsorted(keys, distinct)][where]


def _joined(scored: pa.Table, kind: str = "<f4") -> tuple[np.ndarray, np.ndarray]:
    """Sorted grams or words of a block and their scores."""
    keys = np.concatenate([np.zeros(0, np.int64), *(unpack_sorted(x.as_py()) for x in scored["grams"])])
    order = np.argsort(keys)
    logs = np.frombuffer(b"".join(x.as_py() for x in scored["logs"]), kind)
    return keys[order], logs[order].astype(np.float64)


def word_scores(counts: DataFrame) -> tuple[DataFrame, int, int]:
    """Rows of ``COUNTS`` of words -> ``block``, ``grams`` and ``logs``, log10 of each word's count plus
    one, which is 0 for unknown words; all known words and the distinct ones."""
    def total(rows: pa.Table) -> pa.Table:
        n = _part(rows)[1]
        return pa.table({"seen": [int(n.sum())], "distinct": [int((n > 0).sum())]})

    def look_up(rows: pa.Table) -> pa.Table:
        _, n, where = _part(rows)
        return _by_block(rows, np.log10(n + 1.0)[where], "<f8")

    seen, distinct = counts.groupBy("part").applyInArrow(total, "seen long, distinct long").agg(
        F.sum("seen"), F.sum("distinct")).first()
    return counts.groupBy("part").applyInArrow(
        look_up, "block long, grams binary, logs binary"), seen or 0, distinct or 0


def _in_blocks(texts: DataFrame) -> tuple[DataFrame, int]:
    """Numbered texts with their ``block``, and the number of parts for the grams of all. Blocks never
    cross files, whose rows are numbered far apart."""
    rows, size = texts.agg(F.count("*"), F.sum(F.octet_length("text") + 1)).first()
    each = max(1, TEXT_BLOCK * rows // (size or 1))
    parts = max(12, -(-(size or 0) // TEXT_BLOCK))
    return texts.withColumn("block", F.expr(f"{ROW} div {each}")), parts


def _counted(texts: DataFrame, parts: int, keys_of=_grams) -> ContextTree:
    return ContextTree(tabled(texts.select("block", "learns", "text").mapInArrow(
        _count(keys_of, parts), COUNTS)), parts)


def fit_context_tree(texts: DataFrame) -> ContextTree:
    """Learns from all texts (the frame's only column, no nulls)."""
    return _counted(*_in_blocks(numbered(texts.toDF("text").withColumn("learns", F.lit(True)))))


def score_texts(docs: DataFrame, learns: Column, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Scores every row's whole text with models of the rows that ``learns`` selects.

    Columns: the row's position, ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    that training has), ``train_tokens``, ``base_score`` (log10 probability by add-one unigrams),
    ``score`` (log10 probability of the bytes) and ``bits_per_byte``. Null texts count as empty.
    Without training rows every bit has probability one half. Words are compared by 62-bit hashes.
    """
    texts, parts = _in_blocks(numbered(docs.select(
        F.col(id_col).alias("doc_id"), learns.alias("learns"), whole_text(text_col).alias("text"))))
    ends = texts.where("learns").count()
    words, seen, distinct = word_scores(_counted(texts, parts, _words).counts)
    grams = gram_scores(_counted(texts, parts).counts)
    scored = grams.withColumn("word", F.lit(False)).union(words.withColumn("word", F.lit(True)))
    tokens = seen + ends
    scale = float(np.log10(tokens + distinct + (ends > 0) + 1))

    def sums(found: pa.Table, kind: str, asked, size: int) -> list[np.ndarray]:
        """For each text, the number of its grams or words, of those with a score, and the scores."""
        (keys, logs), out = _joined(found, kind), [np.zeros(size) for _ in range(3)]
        for owners, values in asked:
            own = logs[np.searchsorted(keys, values)]
            for total, weights in zip(out, (None, own != 0, own), strict=True):
                total += np.bincount(owners, weights, size)
        return out

    def score(found: pa.Table, own: pa.Table) -> pa.Table:
        text = pa.concat_arrays([c.cast(pa.string()) for c in own["text"].chunks] or [
            pa.array([], pa.string())])
        n, known, logs = sums(found.filter(found["word"]), "<f8", _words(text), len(text))
        _, _, total = sums(found.filter(pc.invert(found["word"])), "<f4", _grams(text), len(text))
        base = logs + np.log10(ends + 1.0) - (n + 1) * scale
        return own.select([ROW, "doc_id", "bytes"]).append_column(
            "n_tokens", pa.array((n + 1).astype(np.int64))).append_column(
            "n_known", pa.array((known + (ends > 0)).astype(np.int64))).append_column(
            "base_score", pa.array(base)).append_column("score", pa.array(total))

    own = texts.select("block", ROW, "doc_id", F.octet_length("text").alias("bytes"), "text")
    kind = texts.schema["doc_id"].dataType.simpleString()
    rows = scored.groupBy("block").cogroup(own.groupBy("block")).applyInArrow(
        score, f"{ROW} long, doc_id {kind}, bytes int, n_tokens long, n_known long, "
               "base_score double, score double")
    return rows.select(
        ROW, "doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        "base_score", "score",
        (-F.col("score") * float(np.log2(10)) / (F.col("bytes") + 1)).alias("bits_per_byte"))
