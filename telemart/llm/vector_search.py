"""Exact top-k search by inner product with vector-approximation files.

Vectors are integers: ``floor(scale * x)`` for each component. Each block of vectors keeps, beside
the exact components, an approximation of a few bits per component. A query first scans the
approximations, which bound every score from below and above. Then it reads exact vectors from the
most promising bound on, and stops once no remaining bound can reach its kth score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemart.llm.rows import ROW, numbered, stored

SCALE = 256
#: Cells per component of the approximation, as bits.
CELL_BITS = 6
#: Rows of one block of vectors, and of one block of queries, on average.
VECTOR_BLOCK = 8192
QUERY_BLOCK = 16_384
#: Exact vectors read between two looks at the bounds.
READ_AHEAD = 32
RESULT = "query_row long, query_id long, row long, vec_id long, score long"


class ApproximationFile:
    """Quantised cells of a block of integer vectors, with the exact vectors behind them."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, vectors: np.ndarray):
        order = np.lexsort((rows, ids))  # ties then fall to the smaller id
        self.ids, self.rows, self.exact = ids[order], rows[order], vectors[order]
        self.low = self.exact.min(0, initial=np.iinfo(np.int64).max)
        span = int((self.exact.max(0) - self.low).max()) if len(ids) else 0
        self.shift = max(0, span.bit_length() - CELL_BITS)
        # Cell numbers are small integers, for which products in floating point are exact enough.
        self.cells = ((self.exact - self.low) >> self.shift).astype(np.float32)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower bound of each score, and what to add for the upper bound of each query."""
        widest = (1 << self.shift) - 1
        base = queries @ self.low.astype(np.float64) + widest * np.minimum(queries, 0).sum(1)
        products = (queries.astype(np.float32) @ self.cells.T).astype(np.float64)
        size = np.abs(queries).sum(1) * (self.cells.max(initial=0) + 1)
        doubt = size * queries.shape[1] * 2.0 ** -23 * (size >= 2 ** 24)  # rounding, if there is any
        lower = products * (1 << self.shift) + (base - doubt * (1 << self.shift))[:, None]
        return lower, widest * np.abs(queries).sum(1) + 2 * doubt * (1 << self.shift)

    def search(self, query: np.ndarray, own_row: int, lower: np.ndarray, width: float,
               k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the k best vectors other than the query's own row."""
        lower = np.where(self.rows == own_row, -np.inf, lower)
        kth = np.partition(lower, -k)[-k] if len(lower) > k else -np.inf
        left = np.flatnonzero((lower + width >= kth) & (lower > -np.inf))
        left = left[np.argsort(-lower[left], kind="stable")]
        at, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        for start in range(0, len(left), READ_AHEAD):
            if len(at) == k and lower[left[start]] + width < scores[-1]:
                break
            read = left[start:start + READ_AHEAD]
            at = np.concatenate([at, read])
            scores = np.concatenate([scores, self.exact[read] @ query])
            best = np.lexsort((at, -scores))[:k]
            at, scores = at[best], scores[best]
        return at, scores


def _components(vectors: Column) -> Column:
    return F.transform(vectors, lambda x: F.floor(x.cast("double") * SCALE).cast("long"))


def _usable(vector: Column) -> Column:
    """At least one component, and no null, infinite or undefined one."""
    return vector.isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (
        F.abs(x.cast("double")) == float("inf")))


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.int64).reshape(-1, size)


def _search_blocks(k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = [np.empty(0, np.int64) for _ in range(5)]
        if vectors.num_rows and queries.num_rows:
            size = vectors["size"][0].as_py()
            file = ApproximationFile(vectors["id"].to_numpy(), vectors["row"].to_numpy(),
                                     _matrix(vectors["vector"], size))
            ids, rows = queries["id"].to_numpy(), queries["row"].to_numpy()
            exact, parts = _matrix(queries["vector"], size), []
            for start in range(0, len(ids), 256):
                own = slice(start, start + 256)
                lower, width = file.bounds(exact[own])
                for i, q in enumerate(range(start, min(start + 256, len(ids)))):
                    at, scores = file.search(exact[q], rows[q], lower[i], width[i], k)
                    n = len(at)
                    parts.append([np.full(n, rows[q]), np.full(n, ids[q]), file.rows[at],
                                  file.ids[at], scores])
            found = [np.concatenate(x) for x in zip(*parts, strict=True)]
        return pa.table(found, ["query_row", "query_id", "row", "vec_id", "score"])

    return run


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the k best other rows for every
    row that ``is_query`` (a condition on the id column) selects.

    Ties go to the smaller id. Rows with a null id, or with a vector that is null, empty or has a
    null or non-finite component, take no part; vectors meet only vectors of their own length. A repeated
    id is another row and may be found. Components and scores must fit 64-bit integers. Every block
    of queries meets every block of vectors in a task of its own; only k rows leave each meeting.
    """
    usable = vectors.where(F.col(id_col).isNotNull() & _usable(F.col(vector_col)))
    rows = stored(numbered(usable.select(
        F.col(id_col).alias("id"), is_query.alias("asks"), F.size(vector_col).alias("size"),
        _components(F.col(vector_col)).alias("vector"))).withColumnRenamed(ROW, "row"))
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    vector_blocks, query_blocks = -(-total // VECTOR_BLOCK) or 1, -(-asking // QUERY_BLOCK) or 1

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    file = rows.drop("asks").withColumn("v", block(vector_blocks)).withColumn(
        "q", every(query_blocks))
    queries = rows.where("asks").drop("asks").withColumn("q", block(query_blocks)).withColumn(
        "v", every(vector_blocks))
    meeting = ["size", "v", "q"]
    found = file.groupBy(*meeting).cogroup(queries.groupBy(*meeting)).applyInArrow(
        _search_blocks(k), RESULT)
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
