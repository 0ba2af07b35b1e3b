import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerlake.llm import language_model
from tickerlake.llm.hashing import word_hashes


def tokens_of(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    pairs = {w: rng.sample("the of and to in".split(), 2) for w in "the of and to in".split()}
    result = [None, "", "  \n", "É é É"]
    for _ in range(400):
        words, last = [], "the"
        for _ in range(rng.randrange(120)):
            last = rng.choice(pairs[last])
            words.append(last if rng.random() < 0.8 else f"Rare{rng.randrange(3000)}")
        result.append(rng.choice([" ", "\t"]).join(words))
    return result


def test_word_hashes():
    texts = [b"a bc\x0ba ", b"", b" bc", b"\xc3\xa9", b"a\x00b b\x00a"]
    hashes, lengths = word_hashes(texts)
    assert lengths.tolist() == [3, 0, 1, 1, 2]
    a, bc, a2, bc2, e, x, y = hashes.tolist()
    assert a == a2 and bc == bc2 and len({a, bc, e, x, y}) == 5


def test_base_score_equals_plain_counts_and_model_beats_it(documents, texts, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 3000)
    rows = documents(texts).withColumn("block", F.lit("x"))
    found = {r.doc_id: r for r in language_model.score_texts(rows, F.col("doc_id") % 10 != 0).collect()}
    assert len(found) == len(texts)
    counts = Counter(t for i, text in enumerate(texts) if i % 10 for t in tokens_of(text))
    total = sum(counts.values())
    for i, text in enumerate(texts):
        tokens, row = tokens_of(text), found[i]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens)
        assert row.base_score == pytest.approx(base)
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(counts[t] > 0 for t in tokens))
        assert row.train_tokens == total and row.learnt == bool(i % 10)
    held_out = [r for i, r in found.items() if i % 10 == 0]
    assert sum(r.score for r in held_out) > 0.9 * sum(r.base_score for r in held_out)


def test_probabilities_add_up_to_one():
    pairs = np.random.default_rng(1).poisson(0.7, (30, 30))
    pairs = np.minimum(pairs, pairs.T)  # every word is followed as often as it is used
    pairs[3] = pairs[:, 3] = 0
    singles, distinct = pairs.sum(0), int((pairs.sum(0) > 0).sum())
    events = np.array([[b, p, 0.1] for b in range(1, 7) for p in (0, 0.3)])
    weights = language_model.learnt_weights(events, np.arange(12) + 1, 1 / (distinct + 1), 12)
    model = language_model.Model(int(pairs.sum()), distinct, 0, weights)
    for context, followers in zip(singles, pairs):
        # Word 3 was never seen and stands for all unknown ones.
        chances = model.chances(followers, np.full(30, context), singles)[(singles > 0) | (np.arange(30) == 3)]
        assert chances.sum() == pytest.approx(1) and (chances > 0).all()
    nothing = language_model.learnt_weights(np.zeros((0, 3)), np.zeros(0), 1, 1)
    assert language_model.Model(0, 0, 0, nothing).weights.sum() == pytest.approx(1)


def test_order_of_rare_words_counts(documents):
    rng = random.Random(4)
    phrases = [f"first{i} second{i} third{i}" for i in range(2000)]
    texts = [" ".join(rng.sample(phrases, 40)) for _ in range(500)]
    known = rng.sample(phrases, 40)
    turned = [" ".join(reversed(phrase.split())) for phrase in known]
    rows = documents([*texts, " ".join(known), " ".join(turned)])
    found = {r.doc_id: r for r in language_model.score_texts(rows, F.col("doc_id") < 500).collect()}
    assert found[500].base_score == pytest.approx(found[501].base_score)
    assert found[500].score > found[501].score + 100


def test_nothing_to_learn_from_and_repeated_rows(documents):
    rows = documents([(1, "a b", None, None, None), (1, "a b", None, None, None), (None, None, None, None, None)])
    found = language_model.score_texts(rows, F.lit(None)).collect()
    assert len(found) == 3 and all(r.train_tokens == 0 and r.n_known == 0 for r in found)
    assert language_model.score_texts(documents([]), F.lit(True)).count() == 0


def test_texts_hashed_in_pieces_give_the_same_words():
    texts = [b"", b"one", b" two  words ", b"many words\tin\n a long text " * 50, b"x" * 300]
    whole, lengths = word_hashes(texts)
    for size in (1, 7, 100, 10_000):
        hashes, found = language_model._hashed(texts, size)
        assert (hashes == whole).all() and (found == lengths).all()
