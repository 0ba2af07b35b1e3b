import random

import numpy as np
import xxhash

from tickerlake.llm import simhash
from tickerlake.operators.components import component_labels


def plain_fingerprint(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """prints: {doc_id: fingerprint}"""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


def test_close_pairs_equal_brute_force():
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(5)]
    prints = list({b ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(4))) for b in base * 60})
    groups = [rng.randrange(2) for _ in prints]
    found = {
        tuple(sorted(pair))
        for a, b in simhash.close_pairs(np.array(groups), np.array(prints, np.uint64), 2)
        for pair in zip(a.tolist(), b.tolist())
    }
    expected = {
        (i, j)
        for j in range(len(prints))
        for i in range(j)
        if groups[i] == groups[j] and (prints[i] ^ prints[j]).bit_count() <= 2
    }
    assert found == expected and expected


def test_near_duplicates_equal_brute_force(documents):
    rng = random.Random(2)
    words = ["Alpha", "beta", "GAMMA", "delta", "éta", "zeta x", "eta", "theta"]
    texts = [None, "", " \t\n", "One", "one", "two words", "ÉTÉ été"]
    for _ in range(6):
        long = [rng.choice(words) + str(rng.randrange(50)) for _ in range(400)]
        for _ in range(6):
            copy = list(long)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(texts)).collect()}
    prints = {i: plain_fingerprint(t or "") for i, t in enumerate(texts)}
    assert {i: r.fingerprint % 2**64 for i, r in found.items()} == prints
    labels = plain_components(prints)
    assert {i: r.component_id for i, r in found.items()} == labels
    assert len(set(labels.values())) < len(texts) - 10


def test_repeated_rows_extra_columns_and_empty_table(spark, documents):
    from pyspark.sql import functions as F

    rows = documents([(5, "a b c d", None, None, 1), (5, "a b c d", None, None, 1), (None, "x", None, None, 1)])
    rows = rows.withColumn("fingerprint", F.lit("other")).withColumn("component_id", F.lit(9))
    found = sorted(simhash.near_duplicates(rows).select("doc_id", "component_id").collect(), key=str)
    assert [tuple(r) for r in found] == [(5, 5), (5, 5), (None, None)]
    assert simhash.near_duplicates(documents([])).count() == 0


def test_component_labels_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(100)] + [(300, 200), (None, 1), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in component_labels(links).collect()}
    assert found == {**{i: 0 for i in range(101)}, 200: 200, 300: 200}
