"""Nearest vectors by largest inner product, found by counting hash collisions.

Vectors are dealt into shards. A shard projects its vectors on random lines
and keeps, for each line, their order along it. A query opens a window around
its own place on every line; vectors inside it collide with the query. The
windows grow together until enough vectors collide on most lines, and only
those are compared with the query exactly. Widening a window stands for
hashing again with wider buckets, so one set of orders serves every distance.

Largest inner products become smallest distances by giving each vector one
more component, which brings all of them to the same length. Shards hold
vectors of similar length, so that this component stays small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.common import record_batch, settled

LINES = 64
# Lines, of all, that a vector must collide on to be compared exactly.
THRESHOLD = 34
# Vectors of a shard compared exactly with each query: at least this share.
COMPARED_SHARE = 0.5
# First width of the windows, as a share of the shard's spread, and its growth.
FIRST_SHARE, GROWTH = 0.3, 1.2
SHARD_ROWS = 8192
# Queries sent to all shards at once.
BLOCK_QUERIES = 10_000


class Shard:
    """Vectors with their order along random lines."""

    def __init__(self, vectors: np.ndarray, seed: int = 3):
        self.vectors = vectors
        squares = (vectors**2).sum(1)
        longest = np.sqrt(squares.max())
        rest = np.sqrt(squares.max() - squares)
        lines = np.random.default_rng(seed).normal(size=(vectors.shape[1] + 1, LINES))
        self.lines, self.longest = lines[:-1], longest
        places = vectors @ self.lines + rest[:, None] * lines[-1]
        self.order = places.argsort(axis=0).T.copy()
        self.places = np.take_along_axis(places.T, self.order, axis=1)

    def candidates(self, queries: np.ndarray, wanted: int) -> Iterator[np.ndarray]:
        """For each query, the vectors colliding on enough lines: at least ``wanted``, or all."""
        size = len(self.vectors)
        if size <= wanted:
            yield from (np.arange(size) for _ in queries)
            return
        centres = queries @ self.lines * (self.longest / np.linalg.norm(queries, axis=1, keepdims=True))
        first = FIRST_SHARE * (self.places[:, -1] - self.places[:, 0]).mean() / 2
        starts, ends = self._windows(centres, first)
        for centre, start, end in zip(centres, starts, ends):
            found, half = self._colliding(start, end), first
            while len(found) < wanted:
                half = max(half * GROWTH, np.finfo(float).tiny)
                (start,), (end,) = self._windows(centre[None], half)
                found = self._colliding(start, end)
            yield found

    def _windows(self, centres: np.ndarray, half: float) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of the windows in each line's order, by query and line."""
        lines = list(zip(self.places, centres.T))
        return (
            np.stack([np.searchsorted(p, c - half) for p, c in lines], axis=1),
            np.stack([np.searchsorted(p, c + half, "right") for p, c in lines], axis=1),
        )

    def _colliding(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        inside = [order[a:b] for order, a, b in zip(self.order, starts.tolist(), ends.tolist())]
        return np.flatnonzero(np.bincount(np.concatenate(inside), minlength=len(self.vectors)) >= THRESHOLD)

    def best(self, query: np.ndarray, found: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of the found vectors by score, then id, with their scores."""
        rough = (self.vectors @ query)[found]
        if len(found) > k:
            # Leaves room for rounding; the scores that count are summed alike for every vector.
            least = np.partition(rough, -k)[-k]
            found = found[rough >= least - 1e-9 * max(1.0, abs(least))]
        scores = (self.vectors[found] * query).sum(axis=1)
        first = np.lexsort((ids[found], -scores))[:k]
        return found[first], scores[first]


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components that are not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query row.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score`` (the inner product in double precision);
    ties go to the smaller ``vec_id``. A query is not compared with rows of its
    own ``vec_id``. Null, zero and incomplete vectors take no part, nor do those
    of another length than most. Of repeated queries, one is answered.
    """
    clean = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), is_query.alias("asks"))
    clean = clean.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    length = clean.agg(F.mode(F.size("embedding"))).first()[0]
    clean = clean.filter(F.size("embedding") == (length or 0))
    rows, queries = clean.agg(F.count("*"), F.count_if("asks")).first()
    shards = clean.repartitionByRange(
        max(1, math.ceil(rows / SHARD_ROWS)), squares, F.xxhash64("vec_id")
    ).select("vec_id", "embedding")
    blocks = max(1, math.ceil(queries / BLOCK_QUERIES))
    answers = []
    for block in range(blocks):
        asked = clean.filter(F.col("asks") & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block))
        found = _search(shards, asked.dropDuplicates(["vec_id"]).select("vec_id", "embedding").toArrow(), k)
        best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
        ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
        answers.append(ranked.select("query_id", "rank", "vec_id", "score"))
    return answers[0] if blocks == 1 else reduce(DataFrame.unionByName, map(settled, answers))


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _search(shards: DataFrame, asked: pa.Table, k: int) -> DataFrame:
    """The best ``k`` of each shard for each query."""
    query_ids = asked["vec_id"].to_numpy()
    queries = _matrix(asked["embedding"], len(query_ids)) if len(query_ids) else np.zeros((0, 0))
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        ids = np.concatenate([batch.column(0).to_numpy() for batch in held])
        shard = Shard(np.concatenate([_matrix(batch.column(1), batch.num_rows) for batch in held]))
        # One more than asked for, as the query itself may be among them.
        wanted = max(k + 1, math.ceil(COMPARED_SHARE * len(ids)))
        for query_id, query, found in zip(query_ids.tolist(), queries, shard.candidates(queries, wanted)):
            best, scores = shard.best(query, found[ids[found] != query_id], ids, k)
            yield record_batch(schema, [np.full(len(best), query_id), ids[best], scores])

    return shards.mapInArrow(run, "query_id long, vec_id long, score double")
