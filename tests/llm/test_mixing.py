import random

import pytest
from pyspark.sql import functions as F

from tickerlake.llm import mixing


def reshared_targets(sizes, weights=(5, 2, 1)):
    """Give out the budget by weight, cap, and reshare the excess until none is left."""
    names = sorted(sizes, key=lambda n: (n is None, n or ""))
    weight = {n: weights[i % 3] for i, n in enumerate(names)}
    target, left, free = dict.fromkeys(names, 0.0), 1.5 * sum(sizes.values()), set(names)
    while left > 1e-9 and free:
        total = sum(weight[n] for n in free)
        for n in free:
            target[n] += left * weight[n] / total
        left = sum(max(0, target[n] - 2 * sizes[n]) for n in names)
        target = {n: min(t, 2 * sizes[n]) for n, t in target.items()}
        free = {n for n in names if target[n] < 2 * sizes[n]}
    return target


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(4)
    sources = ["a"] * 6 + ["b", "c", "é", "Z", None, ""]
    rows = [(i, "w\t" * rng.choice([1, 5, 40, 200]), None, rng.choice(sources), None) for i in range(1500)]
    return rows + [(1500, None, None, "a", 1), (1501, "", None, "only empty", 1), (None, "x y", None, "a", 1)]


def test_targets_and_words_taken(documents, corpus, monkeypatch):
    monkeypatch.setattr(mixing, "SLICE_ROWS", 50)
    rows = mixing.mix(documents(corpus), ["doc_id", "source"]).collect()
    assert len(rows) == len(corpus)
    sizes, taken = {}, {}
    for row in rows:
        name = row.document.source
        sizes[name] = sizes.get(name, 0) + row["size"]
        taken[name] = taken.get(name, 0) + row.taken
        assert row.taken in (0, row["size"], 2 * row["size"])
        assert len(row.positions) * row["size"] == row.taken
        assert all(0 <= p <= 1 for p in row.positions) and row.positions == sorted(row.positions)
    expected = reshared_targets(sizes)
    for row in rows:
        assert row.source_size == sizes[row.document.source]
        assert row.target == pytest.approx(expected[row.document.source])
    for name, words in taken.items():
        assert abs(words - expected[name]) <= 200


def test_reruns_agree_whatever_the_partitions(documents, corpus):
    plan = lambda df: sorted(map(str, mixing.mix(df, ["doc_id"]).collect()))
    assert plan(documents(corpus)) == plan(documents(corpus[::-1]).repartition(7))


def test_words_asked_for_follow_the_schedules(documents):
    rows = documents([(i, "a b c d", None, "abc"[i % 3], None) for i in range(3000)])
    ordered = mixing.training_order(rows.withColumn("position", F.lit("old"))).collect()
    assert [r.position for r in ordered] == sorted(r.position for r in ordered)
    early = [r.source for r in ordered if r.position < 0.5]
    late = [r.source for r in ordered if r.position >= 0.5]
    # Integrals of 6 -> 4 over the halves are 2.75 and 2.25, those of 0.5 -> 1.5 are 0.375 and 0.625.
    assert early.count("a") / late.count("a") == pytest.approx(2.75 / 2.25, rel=0.02)
    assert early.count("b") == pytest.approx(late.count("b"), rel=0.02)
    assert early.count("c") / late.count("c") == pytest.approx(0.375 / 0.625, rel=0.02)


def test_empty_table(documents):
    assert mixing.training_order(documents([])).count() == 0
    assert mixing.mix(documents([None, ""]), ["doc_id"]).agg(F.sum("taken")).first()[0] == 0
