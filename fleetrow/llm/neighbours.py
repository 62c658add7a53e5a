"""Nearest neighbours by counting collisions on sorted projections.

Vectors are projected on random lines and kept sorted on each. A query looks at a
window around its own place on every line; the windows widen together until the
nearest vectors found lie within the radius that the windows stand for. Only
vectors that fall into enough windows have their distance computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from fleetrow.llm.counts import row_blocks

QUERIES_PER_PASS = 10_000
_CHUNK = 50_000
_LINES = 48
_WIDTH = 2.72      # of a window, in radii: a vector at the radius collides on 83 % of the lines
_NEEDED = 0.68     # share of the lines on which a vector must collide
_GROWTH = 1.4      # of the radius from one round of windows to the next


def _vectors(batch: pa.RecordBatch, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors that take part: all components finite, not all zero."""
    lists = batch.column("embedding")
    fits = pc.fill_null(pc.equal(pc.list_value_length(lists), dimensions), False)
    fits = pc.and_(fits, pc.is_valid(batch.column("vec_id")))
    batch = batch.filter(fits)
    values = batch.column("embedding").flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    values = values.reshape(-1, dimensions)  # nulls are NaN now
    good = np.isfinite(values).all(axis=1) & values.any(axis=1)
    return batch.column("vec_id").to_numpy()[good], values[good]


class _SortedLines:
    """A chunk of vectors, sorted along every line."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lines: np.ndarray):
        self.ids, self.vectors = ids, vectors
        places = (vectors @ lines).T
        self.order = np.argsort(places, axis=1)
        self.places = np.take_along_axis(places, self.order, axis=1)

    def nearest(self, query_id: int, query: np.ndarray, at: np.ndarray, k: int, radius: float,
                best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Improve ``best`` (distances, ids; sorted) by what this chunk holds."""
        counts = np.zeros(len(self.ids), np.int64)
        seen = self.ids == query_id
        left = right = None
        if len(best[0]) == k:  # no need to start below the distance to beat
            radius = max(radius, best[0][-1])
        while True:
            reach = radius * _WIDTH / 2
            low = [p.searchsorted(a - reach, "left") for p, a in zip(self.places, at)]
            high = [p.searchsorted(a + reach, "right") for p, a in zip(self.places, at)]
            if left is None:
                new = [o[a:b] for o, a, b in zip(self.order, low, high)]
            else:
                new = [o[a:b] for o, a, b in zip(self.order, low, left)]
                new += [o[a:b] for o, a, b in zip(self.order, right, high)]
            left, right = low, high
            counts += np.bincount(np.concatenate(new), minlength=len(counts))
            found = np.flatnonzero((counts >= _NEEDED * len(at)) & ~seen)
            if len(found):
                seen[found] = True
                distances = np.sqrt(((self.vectors[found] - query) ** 2).sum(axis=1))
                distances, ids = np.concatenate([best[0], distances]), np.concatenate([best[1], self.ids[found]])
                order = np.lexsort((ids, distances))[:k]
                best = distances[order], ids[order]
            if seen.all() or (len(best[0]) == k and best[0][-1] <= radius):
                return best
            radius *= _GROWTH


def _search(shared, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries, lines, radius = shared.value
        at = queries @ lines
        best = [(np.zeros(0), np.zeros(0, np.int64))] * len(queries)

        def look(parts: list[tuple[np.ndarray, np.ndarray]]) -> None:
            chunk = _SortedLines(*(np.concatenate(x) for x in zip(*parts)), lines)
            if len(chunk.ids):
                for i, query in enumerate(queries):
                    best[i] = chunk.nearest(query_ids[i], query, at[i], k, radius, best[i])

        parts = []
        for batch in batches:
            parts.append(_vectors(batch, queries.shape[1]))
            if sum(len(ids) for ids, _ in parts) >= _CHUNK:
                look(parts)
                parts = []
        if parts:
            look(parts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(query_ids, [len(d) for d, _ in best])),
             pa.array(np.concatenate([i for _, i in best])), pa.array(np.concatenate([d for d, _ in best]))],
            ["query_id", "vec_id", "score"])
    return run


def _start_radius(queries: np.ndarray) -> float:
    """Half the least distance between a few hundred queries: windows start small."""
    few = queries[:: max(1, len(queries) // 256)]
    gaps = np.sqrt(np.maximum(((few[:, None] - few[None]) ** 2).sum(axis=2), 0))
    gaps = gaps[gaps > 0]
    return float(gaps.min()) / 2 if len(gaps) else float(np.abs(few).max())


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, seed: int = 7) -> DataFrame:
    """The ``k`` vectors nearest to each query by Euclidean distance, its own row excepted.

    Both sides have ``vec_id`` and ``embedding``. Vectors that are null or all zero, or
    hold null or non-finite components, take no part, nor do those whose length is not the
    commonest. Queries go out in blocks of ``QUERIES_PER_PASS``, one pass over
    all vectors each, so what a task holds does not grow with the table. Equal distances
    are ordered by ``vec_id``; a repeated row is a candidate of its own.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the exact distance.
    Which vectors are looked at depends on random lines: a neighbour is missed rarely.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding")
    schema = "query_id long, vec_id long, score double"
    found = spark.createDataFrame([], schema)
    length = (vectors.groupBy(F.size("embedding").alias("length")).count().where("length > 0")
              .orderBy(F.desc("count"), F.desc("length")).first())
    lines = np.random.default_rng(seed).standard_normal((length[0] if length else 1, _LINES))
    queries = queries.where("vec_id is not null").where(F.size("embedding") == len(lines)).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).dropDuplicates(["vec_id"])
    for block in row_blocks(queries, QUERIES_PER_PASS):
        rows = pa.RecordBatch.from_arrays([pa.array([r[0] for r in block], pa.int64()),
                                           pa.array([r[1] for r in block], pa.list_(pa.float64()))],
                                          ["vec_id", "embedding"])
        ids, values = _vectors(rows, len(lines))
        if len(ids):
            shared = spark.sparkContext.broadcast((ids, values, lines, _start_radius(values)))
            found = found.union(vectors.mapInArrow(_search(shared, k), schema))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all embeddings."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
