import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickerlake.llm import token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = [
    " ", " ", "  ", "\n", "\t", "\r\n", "a", "word", " the", "Straße", "'s", "'ll", "12", "é", "中文", "　", "\x1c", "\x85",
    "<|endoftext|>", ",", "...", "🙂", "​", "�", "\0",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(MODEL)


def expected(tokenizer, texts):
    return [len(found.ids) for found in tokenizer.encode_batch([text or "" for text in texts], add_special_tokens=False)]


def test_equals_the_tokenizer(spark, documents, tokenizer):
    rng = random.Random(1)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(40))) for _ in range(3000)]
    texts += [None, "", " ", "again and again", "again and again", "x" * 5000, "long text. " * 200_000]
    found = documents(texts).select("doc_id", token_counts.token_count(F.col("text"), MODEL).alias("n"))
    assert [r.n for r in found.orderBy("doc_id").collect()] == expected(tokenizer, texts)
    assert documents([]).select(token_counts.token_count(F.col("text"), MODEL)).count() == 0


def test_full_caches_and_short_stretches_change_nothing(tokenizer, monkeypatch):
    monkeypatch.setattr(token_counts, "CACHED_CHARACTERS", 50)
    monkeypatch.setattr(token_counts.stretches, "__defaults__", (20,))
    with open(MODEL, encoding="utf-8") as file:
        counter = token_counts.Counter(file.read(), {" the": 1})
    rng = random.Random(2)
    texts = ["".join(rng.choices(PIECES, k=200)) for _ in range(200)]
    assert counter.count(texts) == expected(tokenizer, texts)


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        token_counts.token_count(F.lit("a"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
