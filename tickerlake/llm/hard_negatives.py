"""Mine hard negatives: vectors of other labels that score almost as well as a positive.

Vectors are rounded to whole numbers, so that inner products are exact. They are
dealt into buckets of similar length. An anchor that needs a certain score gets
no match from a bucket whose vectors are too short for it. In the others, the
score needed bounds the angle to the anchor, and so each coordinate of a match.
A bucket keeps its vectors sorted by every coordinate: the anchor's largest
coordinates each give a range of feasible vectors, and only vectors inside all
of the ranges are compared with the anchor exactly.

Every anchor first meets one bucket of long vectors. The scores found there are
the least that matches in the other buckets must reach.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.common import record_batch, settled

BUCKET_ROWS = 8192
# Anchors that meet a bucket together.
BLOCK_ANCHORS = 4096
# Coordinates of an anchor, largest first, whose feasible ranges are intersected.
FOCUS = 4
# A range is worth following if it leaves out at least this share of a bucket.
LEFT_OUT = 0.5

_BUCKET = pa.schema(
    [("bucket", pa.int32()), ("longest", pa.float64()), ("ids", pa.binary()), ("labels", pa.binary()), ("vectors", pa.binary())]
)
_BUCKET_DDL = "bucket int, longest double, ids binary, labels binary, vectors binary"
_BLOCK = pa.schema([("block", pa.int32()), ("buckets", pa.list_(pa.int32())), ("least", pa.binary()), ("anchors", pa.binary())])
_BLOCK_DDL = "block int, buckets array<int>, least binary, anchors binary"
_FOUND = pa.schema([("anchor_id", pa.int64()), ("limit", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())])


class Bucket:
    """Vectors of similar length, with their order along each coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.lengths = np.sqrt((vectors**2).sum(1))
        self.longest = self.lengths.max(initial=0.0)
        self._sorted: tuple[np.ndarray, np.ndarray] | None = None

    @classmethod
    def unpacked(cls, row: dict) -> Bucket:
        ids = np.frombuffer(row["ids"], np.int64)
        return cls(ids, np.frombuffer(row["labels"], np.int64), np.frombuffer(row["vectors"], np.float64).reshape(len(ids), -1))

    def _by_coordinate(self) -> tuple[np.ndarray, np.ndarray]:
        """The order of the vectors along each coordinate of their directions, and the sorted values."""
        if self._sorted is None:
            directions = (self.vectors / np.maximum(self.lengths, 1e-300)[:, None]).T
            order = directions.argsort(axis=1)
            self._sorted = order, np.take_along_axis(directions, order, axis=1)
        return self._sorted

    def feasible(self, anchor: np.ndarray, least: float) -> np.ndarray | None:
        """Places of the vectors that may score ``least`` with the anchor; None stands for all."""
        reach = np.linalg.norm(anchor) * self.longest
        if least <= 0:
            return None
        if least > reach * (1 + 1e-9):
            return np.zeros(0, np.int64)
        widest = math.acos(min(1.0, least / reach))
        direction = anchor / np.linalg.norm(anchor)
        focus = np.argsort(-np.abs(direction))[:FOCUS]
        angles = np.arccos(np.clip(direction[focus], -1, 1))
        low, high = np.cos(np.minimum(angles + widest, np.pi)) - 1e-9, np.cos(np.maximum(angles - widest, 0)) + 1e-9
        # The ranges hold for directions only; a bound on them needs no vector to be looked at.
        if (high - low).min() >= 2 * (1 - LEFT_OUT):
            return None
        order, values = self._by_coordinate()
        starts = [np.searchsorted(values[f], at) for f, at in zip(focus, low)]
        ends = [np.searchsorted(values[f], at, "right") for f, at in zip(focus, high)]
        ranges = sorted((order[f, a:b] for f, a, b in zip(focus, starts, ends)), key=len)
        if len(ranges[0]) > (1 - LEFT_OUT) * len(self.ids):
            return None
        inside = ranges[0]
        for other in ranges[1:]:
            if len(other) <= (1 - LEFT_OUT) * len(self.ids):
                inside = np.intersect1d(inside, other, assume_unique=True)
        return inside

    def scores(self, anchors: np.ndarray, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each anchor, places of the vectors that score at least ``least``, and their scores."""
        for first in range(0, len(anchors), 256):
            block, wanted = anchors[first : first + 256], least[first : first + 256]
            feasible = [self.feasible(anchor, at) for anchor, at in zip(block, wanted)]
            whole = [i for i, places in enumerate(feasible) if places is None]
            products = dict(zip(whole, block[whole] @ self.vectors.T))
            for i, places in enumerate(feasible):
                if places is None:
                    found = np.flatnonzero(products[i] >= wanted[i])
                    yield found, products[i][found].astype(np.int64)
                else:
                    exact = self.vectors[places] @ block[i]
                    yield places[exact >= wanted[i]], exact[exact >= wanted[i]].astype(np.int64)


def _best(bucket: Bucket, places: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """The order of found vectors: higher scores first, then smaller ids."""
    return np.lexsort((bucket.ids[places], -scores))


def _vectors(anchors: pa.Table) -> np.ndarray:
    column = anchors["vector"].combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(anchors), -1)


# Anchors with their ``least`` score go in; (place of the anchor, place of its limit, ids, scores) come out.
Search = Callable[[Bucket, pa.Table, np.ndarray], Iterator[tuple[int, int, np.ndarray, np.ndarray]]]


def _positives(bucket: Bucket, anchors: pa.Table, least: np.ndarray, count: int):
    """The bucket's best vectors of each anchor's own label."""
    ids, labels = anchors["anchor_id"].to_numpy(), anchors["label"].to_numpy()
    for i, (places, scores) in enumerate(bucket.scores(_vectors(anchors), least)):
        own = (bucket.labels[places] == labels[i]) & (bucket.ids[places] != ids[i])
        places, scores = places[own], scores[own]
        best = _best(bucket, places, scores)[:count]
        yield i, 0, bucket.ids[places[best]], scores[best]


def _negatives(bucket: Bucket, anchors: pa.Table, least: np.ndarray, count: int):
    """The bucket's best vectors of other labels within the limits that each positive sets."""
    labels, limits = anchors["label"].to_numpy(), anchors["limits"].to_pylist()
    for i, (places, scores) in enumerate(bucket.scores(_vectors(anchors), least)):
        others = (bucket.labels[places] != labels[i]) & (scores <= max(limit["high"] for limit in limits[i]))
        places, scores = places[others], scores[others]
        best = _best(bucket, places, scores)
        places, scores = places[best], scores[best]
        for j, limit in enumerate(limits[i]):
            first = np.searchsorted(-scores, -limit["high"])
            taken = slice(first, first + np.count_nonzero(scores[first : first + count] >= limit["low"]))
            yield i, j, bucket.ids[places[taken]], scores[taken]


def _stored_buckets(clean: DataFrame, rows: int) -> DataFrame:
    """One row for each bucket, longest vectors first."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if held:
            table = pa.Table.from_batches(held)
            vectors = _vectors(table)
            row = (
                TaskContext.get().partitionId(), float(np.sqrt((vectors**2).sum(1).max())),
                table["vec_id"].to_numpy().tobytes(), table["label"].to_numpy().tobytes(), vectors.tobytes(),
            )
            yield record_batch(_BUCKET, zip(row))

    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    dealt = clean.repartitionByRange(max(1, math.ceil(rows / BUCKET_ROWS)), squares.desc(), F.xxhash64("vec_id"))
    return settled(dealt.select("vec_id", "label", "vector").mapInArrow(pack, _BUCKET_DDL))


def _searched(anchors: DataFrame, asked: int, buckets: DataFrame, search: Search, count: int) -> DataFrame:
    """The ``count`` best of every bucket for each anchor and limit.

    Anchors travel in blocks, and only to buckets with vectors long enough for one of them.
    Returns ``anchor_id``, ``limit`` (the place of the limit), ``vec_id`` and ``score``.
    """
    longest = buckets.select("bucket", "longest").orderBy("bucket").collect()
    first = Bucket.unpacked(buckets.filter(F.col("bucket") == longest[0].bucket).first().asDict())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        least = np.full(len(table), np.inf)
        lowest = np.array([min(limit["low"] for limit in limits) for limits in table["limits"].to_pylist()], float)
        for i, _, _, scores in search(first, table, lowest):
            # With enough matches here, those elsewhere must be as good as the last of them.
            least[i] = min(least[i], scores[-1] if len(scores) == count else lowest[i])
        lengths = np.linalg.norm(_vectors(table), axis=1)
        needed = np.where(least > 0, least / np.maximum(lengths, 1e-300), 0).min() * (1 - 1e-9)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as stream:
            stream.write_table(table)
        row = TaskContext.get().partitionId(), [b.bucket for b in longest if b.longest >= needed], least.tobytes(), sink.getvalue().to_pybytes()
        yield record_batch(_BLOCK, zip(row))

    def match(table: pa.Table) -> pa.Table:
        (row,) = table.to_pylist()
        with pa.ipc.open_stream(row["anchors"]) as stream:
            block = stream.read_all()
        ids = block["anchor_id"].to_pylist()
        found = search(Bucket.unpacked(row), block, np.frombuffer(row["least"], np.float64))
        batches = [
            record_batch(_FOUND, [[ids[i]] * len(scores), [j] * len(scores), vec_ids, scores])
            for i, j, vec_ids, scores in found
            if len(scores)
        ]
        return pa.Table.from_batches(batches, _FOUND)

    # Dealt without a key: the number of blocks depends on the anchors alone.
    blocks = settled(anchors.repartition(max(1, math.ceil(asked / BLOCK_ANCHORS))).mapInArrow(pack, _BLOCK_DDL))
    meetings = blocks.select("block", "least", "anchors", F.explode("buckets").alias("bucket")).join(buckets, "bucket")
    found = meetings.groupBy("bucket", "block").applyInArrow(match, "anchor_id long, limit int, vec_id long, score long")
    best = Window.partitionBy("anchor_id", "limit").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
    lowest_percent: int = 50, highest_percent: int = 95, scale: int = 256,
) -> DataFrame:
    """The hardest negatives of each anchor, for each of its best positives.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Components are
    multiplied by ``scale`` and rounded down; scores are inner products of the
    whole numbers. An anchor's positives are its ``positives`` best rows of the
    same label. For each of them, the ``negatives`` best rows of other labels are
    returned whose score lies between ``lowest_percent`` and ``highest_percent``
    of the positive's. Ties go to the smaller ``vec_id``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a null id or label, or
    with a null or incomplete vector, take no part, nor do vectors of another
    length than most. An anchor without positives, or a positive without
    negatives in its range, has no rows. Of repeated ids, one row is used.
    Scores are exact while the squares of a scaled vector add up to less than 2**53.
    """
    embedding = F.col("embedding").cast("array<double>")
    clean = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), embedding.alias("embedding"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks"),
    )
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    clean = clean.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    size = clean.agg(F.mode(F.size("embedding"))).first()[0]
    whole = F.transform("embedding", lambda x: F.floor(x * scale).cast("double"))
    clean = clean.filter(F.size("embedding") == (size or 0)).select("vec_id", "label", "asks", whole.alias("vector"))
    clean = settled(clean.dropDuplicates(["vec_id"]))
    rows, asked = clean.agg(F.count("*"), F.count_if("asks")).first()
    kind = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not rows or not asked or not size:
        return vectors.sparkSession.createDataFrame([], kind)
    buckets = _stored_buckets(clean, rows)

    anchors = clean.filter("asks").select(F.col("vec_id").alias("anchor_id"), "label", "vector")
    anything = F.array(F.struct(F.lit(-math.inf).alias("low"), F.lit(math.inf).alias("high")))
    own = _searched(anchors.withColumn("limits", anything), asked, buckets, partial(_positives, count=positives), positives)
    own = own.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positives"))

    # Whole numbers of at most 2**53 keep these products and the division by 100 exact.
    limits = F.transform(
        "positives",
        lambda p: F.struct(
            F.ceil((p.score * lowest_percent).cast("decimal(38,0)") / 100).cast("double").alias("low"),
            F.floor((p.score * highest_percent).cast("decimal(38,0)") / 100).cast("double").alias("high"),
        ),
    )
    ranged = settled(anchors.join(own, "anchor_id").withColumn("limits", limits))
    found = _searched(
        ranged.select("anchor_id", "label", "vector", "limits"), asked, buckets, partial(_negatives, count=negatives), negatives
    )
    positive = F.get("positives", F.col("limit"))
    return found.join(ranged.select("anchor_id", "positives"), "anchor_id").select(
        "anchor_id", positive.vec_id.alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        positive.score.alias("positive_score"), F.col("score").alias("negative_score"),
    )
