import math

import numpy as np
from pyspark.sql import functions as F

from tickerlake.llm import hard_negatives as mining

KIND = "vec_id long, embedding array<float>, label int"


def by_hand(rows, every, positives=5, negatives=3):
    """Brute force over (id, vector, label); anchors are the ids divisible by ``every``."""
    whole = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows]
    expected = set()
    for anchor_id, anchor, label in whole:
        if anchor_id % every:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(anchor, v)), i, other == label) for i, v, other in whole if i != anchor_id)
        for positive, positive_id, _ in [r for r in ranked if r[2]][:positives]:
            fitting = [r for r in ranked if not r[2] and 50 * -positive <= 100 * -r[0] <= 95 * -positive]
            for rank, (negative, negative_id, _) in enumerate(fitting[:negatives], 1):
                expected.add((anchor_id, positive_id, rank, negative_id, -positive, -negative))
    return expected


def mined(spark, rows, every):
    table = spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], label) for i, v, label in rows], KIND)
    # A further column that shares its name with one of the result.
    found = mining.hard_negatives(table.withColumn("rank", F.lit("x")), F.col("vec_id") % every == 0).collect()
    assert len(found) == len({tuple(r) for r in found})
    return {tuple(r) for r in found}


def test_equals_brute_force_over_several_buckets_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(mining, "BUCKET_ROWS", 150)
    monkeypatch.setattr(mining, "BLOCK_ANCHORS", 20)
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=12) * rng.choice([0.1, 0.5, 1]), int(rng.integers(4))) for i in range(900)]
    assert mined(spark, rows, 10) == by_hand(rows, 10)


def test_close_groups_and_a_frequent_vector(spark, monkeypatch):
    monkeypatch.setattr(mining, "BUCKET_ROWS", 200)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(8, 10))
    rows = [(i, centres[i % 8] + rng.normal(size=10) * 0.2, i // 8 % 3) for i in range(600)]
    rows += [(i, centres[0], i % 3) for i in range(600, 900)]
    assert mined(spark, rows, 20) == by_hand(rows, 20)


def test_coordinates_narrow_the_search():
    rng = np.random.default_rng(3)
    centres = np.eye(16)[rng.integers(16, size=4000)]
    vectors = np.floor(256 * (centres + rng.normal(size=(4000, 16)) * 0.02))
    bucket = mining.Bucket(np.arange(4000), np.zeros(4000, np.int64), vectors)
    least = 0.9 * 256**2
    places = bucket.feasible(vectors[0], least)
    assert len(places) < 500
    assert set(np.flatnonzero(vectors @ vectors[0] >= least)) <= set(places)


def test_unusable_rows_take_no_part(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=3), i % 2) for i in range(60)]
    odd = [(100, None, 1), (110, [1, None, 1], 0), (120, [float("nan"), 1, 1], 0), (130, [float("inf"), 1, 1], 1), (140, [9, 9, 9], None), (150, [1, 2], 1), (160, [], 0)]
    assert mined(spark, rows + odd, 10) == by_hand(rows, 10)


def test_zero_vectors_few_rows_and_no_rows(spark):
    rows = [(0, [0, 0], 1), (1, [0, 0], 1), (2, [0, 0], 2), (3, [1, 0], 2)]
    assert mined(spark, rows, 50) == by_hand(rows, 50) == {(0, 1, 1, 2, 0, 0), (0, 1, 2, 3, 0, 0)}
    assert mined(spark, [(0, [1, 0], 1)], 50) == set()
    assert mined(spark, [(1, [1, 0], 1)], 50) == set()
    assert mined(spark, [], 50) == set()
