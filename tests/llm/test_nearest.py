import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerlake.llm import nearest

KIND = "vec_id long, embedding array<float>, label int"


def exact(rows, k):
    """Brute force over (id, vector) pairs; queries are the ids divisible by 20."""
    result = {}
    for query_id, query in rows:
        if query_id % 20 == 0:
            scores = [(-(v.astype(float) * query.astype(float)).sum(), i) for i, v in rows if i != query_id]
            result[query_id] = [(i, -s) for s, i in sorted(scores)[:k]]
    return result


def search(spark, rows, k=20):
    table = spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 1) for i, v in rows], KIND)
    found = {}
    answers = nearest.nearest(table.withColumn("score", F.lit("x")), F.col("vec_id") % 20 == 0, k)
    for r in answers.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(found[r.query_id])
    return found


def test_recall_and_scores(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 2000)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 100)
    rng = np.random.default_rng(5)
    rows = [(i, (rng.normal(size=64) * rng.choice([0.5, 1, 2])).astype(np.float32)) for i in range(4000)]
    found, expected = search(spark, rows), exact(rows, 20)
    assert found.keys() == expected.keys()
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) for q in expected)
    assert hits >= 0.95 * 20 * len(expected)
    vectors = dict(rows)
    for query_id, answer in found.items():
        for vec_id, score in answer:
            assert score == pytest.approx(float(vectors[query_id].astype(float) @ vectors[vec_id].astype(float)), abs=1e-12)


def test_ties_and_unusable_vectors(spark):
    unit = np.array([1, 0, 0], np.float32)
    rows = [(i, unit * (1 + i % 3)) for i in range(30)]
    odd = [(40, None), (41, []), (42, [0, 0, 0]), (43, [1, None, 1]), (44, [float("nan"), 1, 1]), (45, [float("inf"), 1, 1]), (60, [1, 2])]
    assert search(spark, rows + odd, 12) == exact(rows, 12)


def test_few_or_no_vectors(spark):
    assert search(spark, [(0, [1.0, 2.0]), (1, [3.0, 1.0])]) == {0: [(1, 5.0)]}
    assert search(spark, [(0, [1.0, 2.0])]) == {}
    assert search(spark, []) == {}
