import os
import random
from collections import Counter
from functools import reduce

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickerlake.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
PIECES = [
    " ", " ", " ", "  ", "   ", "\n", "\n\n", "\t", "\r\n", "a", "word", "the", "running", "Straße", "'s", "12", "é", "中文", "　",
    "\x1c", "\x85", "<|endoftext|>", "<s>", "</s>", ",", "...", "🙂", "​", "�", "extraordinarily",
]


@pytest.fixture(scope="module")
def tokenizers():
    a = Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=FILES[1])


def by_hand(tokenizers, text):
    """Groups and links of a whole text from both tokenizers' spans; None without tokens."""
    if not text:
        return None
    a, b = tokenizers
    names = [a.id_to_token(t) for t in a.encode(" " + text, add_special_tokens=False).ids]
    spans = []
    for ids, sizes in (
        ([a.token_to_id(name) for name in names], map(len, names)),
        ((ids := b.encode(text)), [1 if b.is_byte(t) else len(b.id_to_piece(t).replace("▁", " ").encode()) for t in ids]),
    ):
        end, found = 0, []
        for t, size in zip(ids, sizes):
            found.append((end, end + size, t))
            end += size
        spans.append(found)
    data = b"".join(
        bytes([int(b.id_to_piece(t)[3:5], 16)]) if b.is_byte(t) else b.id_to_piece(t).replace("▁", " ").encode() for t in ids
    )
    if data != (" " + text).encode():
        return None
    cuts = sorted({end for _, end, _ in spans[0]} & {end for _, end, _ in spans[1]})
    groups = [
        "|".join(",".join(str(t) for s, e, t in found if first <= s and e <= last) for found in spans)
        for first, last in zip([0, *cuts], cuts)
    ]
    links = [(x, y) for s, e, x in spans[0] for s2, e2, y in spans[1] if s < e2 and s2 < e]
    return len(spans[0]), len(spans[1]), len(groups), ";".join(groups), links


def expected(tokenizers, texts):
    found = [by_hand(tokenizers, text) for text in texts]
    holders = Counter(link for row in found if row for link in set(row[4]))
    best = {}
    for (x, _), n in holders.items():
        best[x] = max(best.get(x, 0), n)
    return [
        (*row[:4], len(row[4]), sum(holders[link] == best[link[0]] for link in row[4]), sum(holders[link] for link in row[4]))
        if row
        else (0, 0, 0, "", 0, 0, 0)
        for row in found
    ]


COLUMNS = ["n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum"]


def made_up(seed, count, length):
    rng = random.Random(seed)
    return ["".join(rng.choices(PIECES, k=rng.randrange(length))) for _ in range(count)]


def test_equals_whole_texts_aligned_by_hand(spark, documents, tokenizers, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(alignment, "COUNTED_LINKS", 500)
    texts = [*made_up(1, 300, 40), None, "", " ", "  ", "a ", " a", "the same text", "the same text", "a▁b"]
    found = alignment.aligned(documents(texts).withColumn("n_a", F.lit("x")), *FILES).orderBy("doc_id").select(*COLUMNS)
    assert [tuple(r) for r in found.collect()] == expected(tokenizers, texts)


def test_long_texts_joined_from_ranges(spark, documents, tokenizers, monkeypatch):
    monkeypatch.setattr(alignment, "RANGE_BYTES", 37)
    monkeypatch.setattr(alignment, "FAN", 3)
    texts = [*made_up(2, 40, 120), "nobreaks" * 30, "a▁b " * 40, None, "short"]
    found = alignment.aligned(documents(texts), *FILES).orderBy("doc_id").select(*COLUMNS)
    assert [tuple(r) for r in found.collect()] == expected(tokenizers, texts)


def test_joining_is_associative_at_any_border(tokenizers):
    with open(FILES[0], encoding="utf-8") as a, open(FILES[1], "rb") as b:
        aligner = alignment.Aligner(a.read(), b.read())
    rng = random.Random(3)
    for text in made_up(3, 60, 30):
        data = (" " + text).encode()
        borders = sorted({0, len(data), *(rng.randrange(len(data) + 1) for _ in range(6))})
        parts = [aligner.fragment(data, first, last) for first, last in zip(borders, borders[1:])]
        whole = by_hand(tokenizers, text)
        split = rng.randrange(len(parts))
        for joined in (
            reduce(alignment.Fragment.__add__, parts),
            reduce(alignment.Fragment.__add__, parts[:split] + [reduce(lambda right, left: left + right, parts[split:][::-1])]),
        ):
            assert joined.exact == (whole is not None or not text)
            if whole:
                assert (joined.groups.n_a, joined.groups.n_b, joined.groups.n_groups, joined.groups.text) == whole[:4]
                assert joined.head == joined.tail == ([], [])


def test_no_documents(spark, documents):
    assert alignment.aligned(documents([]), *FILES).collect() == []
    assert alignment.aligned(documents([None]), *FILES).first().n_a == 0
