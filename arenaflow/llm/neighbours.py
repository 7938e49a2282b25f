"""Nearest vectors along several shifted Hilbert curves.

Each curve orders all vectors by the Hilbert index of a random, shifted
projection, and vectors in the same cell of the grid by their place along one
line, so that a dense cell can be divided. Near vectors tend to be close on some of the curves, so a query is
compared with the vectors in a window around it on each curve, by their exact
distance, and the nearest of all windows are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

CURVES = 32
PROJECTED_DIMENSIONS = 16
BITS = 3
WINDOW = 0.03
"""Share of all ranges that a query is compared with, on each curve, at least."""
SAMPLE_ROWS = 20_000
"""The curves are cut into ranges of equal size as estimated from so many vectors."""
ROWS_PER_RANGE = 50_000


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of grid coordinates of ``bits`` bits."""
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in axes:
            turned = (axis >> level & 1).astype(bool)
            swap = np.where(turned, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(turned, low, swap)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flips = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flips ^= (axes[-1] >> level & 1) * ((1 << level) - 1)
    axes ^= flips
    index = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | axis >> level & 1
    return index


class Curves:
    """Projections, shifts and range limits of all curves."""

    def __init__(self, sample: np.ndarray, ranges: int, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        self.size = sample.shape[1]
        kept = min(PROJECTED_DIMENSIONS, self.size)
        self._projections = [np.linalg.qr(rng.normal(size=(self.size, kept)))[0]
                             for _ in range(CURVES)]
        projected = sample @ self._projections[0]
        spread = projected.std() + 1e-12
        self._low = projected.mean() - 4 * spread
        self._step = 8 * spread / (1 << BITS)
        self._shifts = rng.uniform(-0.5, 0.5, (CURVES, kept)) * self._step
        self.ranges = ranges
        # Copies would repeat a limit, and no vector is in the range between equal limits.
        sample = np.unique(sample, axis=0)
        cuts = np.unique(np.arange(1, ranges) * len(sample) // ranges)
        self._limits = [np.unique(np.sort(self._order(curve, sample))[cuts[cuts > 0]])
                        for curve in range(CURVES)]

    def _order(self, curve: int, vectors: np.ndarray) -> np.ndarray:
        """Hilbert index and place in the cell as one complex number; these sort by both parts."""
        # Summed row by row: equal vectors get equal places, whatever they come with.
        place = np.einsum("ij,jk->ik", vectors, self._projections[curve])
        place += self._shifts[curve] - self._low
        cells = np.clip(place / self._step, 0, (1 << BITS) - 1).astype(np.int64)
        return hilbert_index(cells, BITS) + 1j * place[:, 0]

    def range_of(self, curve: int, vectors: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._limits[curve], self._order(curve, vectors), "right")


def window_reach(ranges: int) -> int:
    """How many ranges on either side of its own a query is compared with."""
    return max(1, int(np.ceil((ranges * WINDOW - 1) / 2)))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


def _nearest(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, k: int):
    """Query number, id and exact distance of the ``k`` nearest vectors of each query."""
    k = min(k, len(ids))
    lengths = (vectors ** 2).sum(1)
    for first in range(0, len(queries), 256):
        some = queries[first:first + 256]
        rough = lengths - 2 * some @ vectors.T
        limit = np.partition(rough, k - 1, axis=1)[:, k - 1:k]
        query, at = np.nonzero(rough <= limit + 1e-9 * (1 + np.abs(limit) + lengths.max()))
        exact = np.sqrt(((vectors[at] - some[query]) ** 2).sum(1))
        order = np.lexsort((ids[at], exact, query))
        query, at, exact = query[order], at[order], exact[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        yield first + query[rank < k], ids[at[rank < k]], exact[rank < k]


def usable_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` of the rows with an id and a finite vector other than zero."""
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
            .where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)))


def nearest_vectors(vectors: DataFrame, query_ids: Callable[[Column], Column], k: int = 10, key: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each row whose id meets the condition ``query_ids``.

    Gives ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean
    distance. Ties go to the smaller id. A row is no neighbour of its own id.

    Vectors that are null, zero or hold a null or non-finite component take no
    part, nor do those of another length than most. Rows that repeat an id and
    vector count once. Of equal vectors only the ``k + 1`` smallest ids are
    compared, as no other can be among the nearest; queries with equal vectors
    are searched once.
    """
    usable = usable_vectors(vectors, key, vector)
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow()["vector"]
    lengths = np.array([len(v) for v in sample.to_pylist()], np.int64)
    size = int(np.bincount(lengths).argmax()) if len(lengths) else 1
    usable = usable.where(F.size("vector") == size)
    sample = np.array([v for v in sample.to_pylist() if len(v) == size], float).reshape(-1, size)
    if not len(sample):
        sample = np.zeros((1, size))
    n = usable.count()
    curves = Curves(sample, max(1, min(100, n // 100), n // ROWS_PER_RANGE))
    reach = window_reach(curves.ranges)

    same = Window.partitionBy("vector").orderBy("id")
    compared = (usable.distinct().withColumn("_n", F.row_number().over(same))
                .where(F.col("_n") <= k + 1).select("id", "vector", F.lit(False).alias("asks")))
    asking = usable.where(query_ids(F.col("id"))).distinct()
    asked = asking.groupBy("vector").agg(F.min("id").alias("id"))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                some = batch.slice(first, 1000)
                matrix = _matrix(some.column(1), size)
                asks = some.column(2).to_numpy(zero_copy_only=False)
                for curve in range(CURVES):
                    at = curves.range_of(curve, matrix)
                    rows, ranges = [np.flatnonzero(~asks)], [at[~asks]]
                    for step in range(-reach, reach + 1):
                        rows.append(np.flatnonzero(asks))
                        ranges.append(at[asks] + step)
                    rows, ranges = np.concatenate(rows), np.concatenate(ranges)
                    inside = (ranges >= 0) & (ranges < curves.ranges)
                    part = some.take(pa.array(rows[inside]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(curve * curves.ranges + ranges[inside], pa.int64()),
                         *part.columns], names=["range", "id", "vector", "asks"])

    def search(group: pa.Table) -> pa.Table:
        asks = group["asks"].to_numpy()
        ids = group["id"].to_numpy()
        matrix = _matrix(group["vector"].combine_chunks(), size)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if asks.any() and not asks.all():
            found += [(ids[asks][query], near, score) for query, near, score in _nearest(
                matrix[~asks], ids[~asks], matrix[asks], k + 1)]
        return pa.table(dict(zip(["asked", "vec_id", "score"], map(np.concatenate, zip(*found)))))

    kind = dict(usable.dtypes)["vector"]
    near = (compared.unionByName(asked.select("id", "vector", F.lit(True).alias("asks")))
            .mapInArrow(placed, f"range long, id long, vector {kind}, asks boolean")
            .groupBy("range").applyInArrow(search, "asked long, vec_id long, score double")
            .groupBy("asked", "vec_id").agg(F.min("score").alias("score")))
    by_distance = Window.partitionBy("asked").orderBy("score", "vec_id")
    near = near.withColumn("_n", F.row_number().over(by_distance)).where(F.col("_n") <= k + 1)
    queries = (asking.withColumnRenamed("id", "query_id")
               .join(asked.withColumnRenamed("id", "asked"), "vector").select("query_id", "asked"))
    ranked = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (queries.join(near, "asked").where("query_id != vec_id")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
