"""Text quality as the probability given by a small byte-level convolutional network.

Learned filters run over the bytes of the whole text. Their mean response in a chunk describes what
the chunk consists of, so repeated words or symbol noise stand out; hidden units look for such
chunks, the strongest chunk of the document counts for each unit, and one logistic unit combines
them. Chunks overlap by half. Training and scoring are plain numpy on one core per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemart.llm.rows import whole_text

HALF = 128  # bytes; a chunk is two neighbouring halves
CODE, WIDTH, STRIDE = 8, 6, 2
FILTERS, HIDDEN = 32, 24
#: Labelled rows that training reads at most, half of them of each label.
SAMPLE_ROWS = 3000
EPOCHS, BATCH, STEP, SEED = 6, 50, 0.01, 7
#: Halves computed at once; bounds memory for very long texts.
BLOCK_HALVES = 2048


def byte_codes() -> np.ndarray:
    """A fixed code for each byte: its kind (upper case, lower case, digit, space, other ASCII) and
    random signs that tell bytes of one kind apart."""
    b = np.arange(256)
    kinds = [(b >= 65) & (b < 91), (b >= 97) & (b < 123), (b >= 48) & (b < 58), b <= 32]
    kinds.append((b < 128) & ~np.any(kinds, axis=0))
    signs = np.random.default_rng(SEED).choice([-1.0, 1.0], (256, CODE - len(kinds)))
    codes = np.column_stack([*kinds, signs]).astype(np.float32)
    codes[0] = 0  # padding
    return codes


CODES = byte_codes()


def _windows(halves: np.ndarray) -> np.ndarray:
    """``(n, HALF)`` bytes -> ``(n, positions, WIDTH * CODE)`` filter inputs."""
    coded = CODES[halves]
    at = np.lib.stride_tricks.sliding_window_view(coded, WIDTH, axis=1)[:, ::STRIDE]
    return np.ascontiguousarray(at.transpose(0, 1, 3, 2)).reshape(len(halves), at.shape[1], -1)


def to_halves(text: str) -> np.ndarray:
    """The text's UTF-8 bytes in rows of ``HALF``, at least two rows, padded with zeros."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    out = np.zeros(max(2, -(-len(data) // HALF)) * HALF, np.uint8)
    out[:len(data)] = data
    return out.reshape(-1, HALF)


@dataclass
class QualityModel:
    """Weights of the network; small enough to travel with each task."""

    filters: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    #: Whether there was any label to learn from.
    informed: bool = True

    @classmethod
    def initial(cls) -> QualityModel:
        rng = np.random.default_rng(SEED)
        draw = lambda n, m: (rng.standard_normal((n, m)) * (2 / n) ** 0.5).astype(np.float32)
        return cls(draw(WIDTH * CODE, FILTERS), draw(FILTERS + 1, HIDDEN),
                   np.zeros(HIDDEN + 1, np.float32))

    def responses(self, halves: np.ndarray) -> np.ndarray:
        """Mean filter responses of each half."""
        return np.concatenate([
            np.maximum(_windows(halves[i:i + BLOCK_HALVES]) @ self.filters, 0).mean(1)
            for i in range(0, len(halves), BLOCK_HALVES)])

    def scores(self, texts: list[str]) -> np.ndarray:
        """The probability of good quality for each whole text."""
        if not texts:
            return np.empty(0)
        parts = [to_halves(t) for t in texts]
        starts = np.cumsum([0, *(len(p) for p in parts)])
        means = self.responses(np.concatenate(parts))
        chunks = np.column_stack([(means[:-1] + means[1:]) / 2, np.ones(len(means) - 1)])
        active = np.maximum(chunks @ self.hidden, 0)
        active[starts[1:-1] - 1] = 0  # those chunks would span two texts; no unit is below zero
        strongest = np.maximum.reduceat(active, starts[:-1])
        return 1 / (1 + np.exp(-(strongest @ self.output[:-1] + self.output[-1])))


def train(texts: list[np.ndarray], labels: np.ndarray, good_share: float) -> QualityModel:
    """Fits the network to whole texts (see :func:`to_halves`) and 0/1 labels by Adam.
    ``good_share`` is the share of label 1 among all labelled rows, which the sample need not have.
    If all labels are equal, every text scores that label; without labels, one half."""
    model = QualityModel.initial()
    model.informed = len(labels) > 0
    if not model.informed:
        return model
    if len(set(labels.tolist())) == 1:
        model.output[-1] = np.inf if labels[0] else -np.inf
        return model
    weights = [model.filters, model.hidden, model.output]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    rng, t = np.random.default_rng(SEED), 0
    for _ in range(EPOCHS):
        for own in np.array_split(rng.permutation(len(labels)), -(-len(labels) // BATCH)):
            t += 1
            gradients = _gradients(model, [texts[i] for i in own], labels[own])
            for w, g, (m, v) in zip(weights, gradients, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= STEP * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    sampled = labels.mean()
    model.output[-1] += np.log(good_share / (1 - good_share)) - np.log(sampled / (1 - sampled))
    return model


def _gradients(model: QualityModel, texts: list[np.ndarray], labels: np.ndarray
               ) -> list[np.ndarray]:
    """All chunks compete for each hidden unit; only the strongest ones have a gradient."""
    halves, ends = np.concatenate(texts), np.cumsum([len(t) for t in texts])
    means = model.responses(halves)
    means = np.column_stack([(means[:-1] + means[1:]) / 2, np.ones(len(means) - 1, np.float32)])
    active = np.maximum(means @ model.hidden, 0)
    best = np.stack([end - len(t) + active[end - len(t):end - 1].argmax(0)
                     for t, end in zip(texts, ends, strict=True)])
    strongest = np.take_along_axis(active, best, 0)
    score = 1 / (1 + np.exp(-(strongest @ model.output[:-1] + model.output[-1])))

    off = ((score - labels) / len(texts)).astype(np.float32)
    used, at = np.unique(best, return_inverse=True)
    to_active = np.zeros((len(used), HIDDEN), np.float32)
    to_active[at.reshape(best.shape), np.arange(HIDDEN)] = (
        off[:, None] * model.output[:-1] * (strongest > 0))
    inputs = _windows(halves[np.stack([used, used + 1], 1).ravel()])
    to_means = (to_active @ model.hidden[:-1].T).repeat(2, 0) / (2 * inputs.shape[1])
    to_raw = (inputs @ model.filters > 0) * to_means[:, None]
    return [inputs.reshape(-1, WIDTH * CODE).T @ to_raw.reshape(-1, FILTERS),
            means[used].T @ to_active, np.append(off @ strongest, off.sum())]


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
                      id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "quality") -> QualityModel:
    """Learns from at most ``sample_rows`` labelled texts, chosen by a hash of their ids, as many
    of each label where there are enough. The driver gets these texts whole."""
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label"))
    order = F.xxhash64("doc_id")
    picks = [known.where(F.col("label") == y).orderBy(order, "doc_id").limit(sample_rows // 2)
             for y in (0, 1)]
    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
    rows = (texts.join(F.broadcast(picks[0].union(picks[1])), "doc_id").select("label", "text")
            .toArrow().to_pandas())
    rows = rows.sort_values(["label", "text"])  # tasks end in any order
    good_share = known.where("label in (0, 1)").agg(F.avg("label")).first()[0]
    return train([to_halves(t) for t in rows["text"]], rows["label"].to_numpy(int), good_share)


def quality_score(text: Column, model: QualityModel) -> Column:
    """The score of each whole text, 0 to 1; null and empty texts are scored as padding alone."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            texts = texts.fillna("").tolist()
            parts = [model.scores(texts[i:i + 64]) for i in range(0, len(texts), 64)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return score(text)
