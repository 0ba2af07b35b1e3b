import random

import pytest
from pyspark.sql import functions as F

from tickerlake.llm import byte_repeats, repeats, word_repeats


def covered(sequences, width, earlier_only):
    """Marks by brute force; sequences are (id, symbols) pairs."""
    starts = {}
    for n, (doc_id, symbols) in enumerate(sequences):
        for i in range(len(symbols) - width + 1):
            starts.setdefault(tuple(symbols[i : i + width]), []).append((doc_id, n, i))
    marks = [[False] * len(symbols) for _, symbols in sequences]
    for places in starts.values():
        for doc_id, n, i in sorted(places)[1:] if earlier_only else places if len(places) > 1 else []:
            marks[n][i : i + width] = [True] * width
    return marks


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    word = lambda: rng.choice(["a", "bb", "é", "ccc", "Dd", "e"])
    passages = [[word() for _ in range(rng.randrange(5, 60))] for _ in range(6)]
    result = [None, "", " ", "a " * 200, "b" * 500, "xyz" * 90]
    for _ in range(150):
        parts = [rng.choice(passages) if rng.random() < 0.4 else [word() for _ in range(rng.randrange(30))] for _ in range(5)]
        result.append(rng.choice([" ", "\n"]).join(w for part in parts for w in part))
    return result + result[20:30]


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(repeats, "PIECE_BYTES", 900)


def test_bytes_equal_brute_force(documents, texts):
    marks = covered([(i, (t or "").encode()) for i, t in enumerate(texts)], 50, False)
    rows = documents(texts).withColumn("block", F.lit(1))
    found = {r.doc_id: r for r in byte_repeats.without_repeats(rows, length=50, anchor=16).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        data = (text or "").encode()
        assert bytes(found[i].kept) == bytes(b for b, gone in zip(data, marks[i]) if not gone), i
        assert found[i].n_bytes == len(data)
        assert len(found[i].spans) == sum(gone and not before for gone, before in zip(marks[i], [False, *marks[i]]))
    assert 0.2 < sum(map(sum, marks)) / sum(map(len, marks)) < 0.9


def test_words_equal_brute_force(documents, texts):
    ids = list(range(len(texts)))
    random.Random(12).shuffle(ids)
    marks = covered([(i, (t or "").split()) for i, t in zip(ids, texts)], 12, True)
    rows = documents([(i, t, None, None, None) for i, t in zip(ids, texts)])
    found = {r.doc_id: r for r in word_repeats.without_repeats(rows, words=12, anchor=4).collect()}
    for i, text, gone in zip(ids, texts, marks):
        assert found[i].kept == " ".join(w for w, g in zip((text or "").split(), gone) if not g), i
        assert found[i].n_words == len(gone)


def test_repeated_rows_and_empty_table(documents):
    same = [(1, "w1 w2 w3 w4 w5 w6", None, None, None)] * 2 + [(None, "w1 w2 w3 w4 w5 w6", None, None, None)]
    kept = sorted(r.kept for r in word_repeats.without_repeats(documents(same), words=5, anchor=2).collect())
    assert kept == ["", "", "w1 w2 w3 w4 w5 w6"]
    assert {bytes(r.kept) for r in byte_repeats.without_repeats(documents(same), length=9, anchor=3).collect()} == {b""}
    assert word_repeats.without_repeats(documents([])).count() == 0


def test_automaton_matches_equal_brute_force():
    from tickerlake.llm.suffix_automaton import SuffixAutomaton

    rng = random.Random(13)
    for _ in range(200):
        known = [[rng.randrange(3) for _ in range(rng.randrange(12))] for _ in range(rng.randrange(5))]
        automaton = SuffixAutomaton()
        for sequence in known:
            automaton.add(sequence)
        parts = {tuple(s[i:j]) for s in known for i in range(len(s)) for j in range(i + 1, len(s) + 1)}
        text = [rng.randrange(3) for _ in range(15)]
        expected = [max((n for n in range(1, i + 2) if tuple(text[i + 1 - n : i + 1]) in parts), default=0) for i in range(15)]
        assert list(automaton.matches(text)) == expected


def test_frequent_anchors_give_the_same(documents, texts, monkeypatch):
    rows = documents(texts)
    kept = lambda: sorted((r.doc_id, r.kept) for r in word_repeats.without_repeats(rows, words=12, anchor=4).collect())
    by_shards = kept()
    monkeypatch.setattr(repeats, "SHARD_SEGMENTS", 3)
    assert kept() == by_shards
    monkeypatch.setattr(repeats, "SHARD_SEGMENTS", 0)
    assert kept() == by_shards
