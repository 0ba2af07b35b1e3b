import random
import re

from pyspark.sql import functions as F

from tickerlake.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def brute_force(text, items):
    words = WORD.findall(lower(text))
    hit, found = set(), set()
    for item_id, item in items:
        wanted = WORD.findall(lower(item))
        n = min(13, len(wanted))
        windows = {tuple(wanted[i : i + n]) for i in range(len(wanted) - n + 1)} if n else set()
        for i in range(len(words)):
            if tuple(words[i : i + n]) in windows and n:
                hit |= set(range(i, i + n))
                found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def table(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def test_equals_brute_force(spark, documents):
    rng = random.Random(3)
    word = lambda: rng.choice(["Äpfel", "one", "Two", "3", "four"])
    items = [(i, " ".join(word() for _ in range(rng.choice([2, 13, 15, 20])))) for i in range(12)]
    items += [(12, None), (13, "?!"), (None, "odd words here"), (2, items[3][1])]
    texts = [None, "", "...", "some odd words here!"]
    for _ in range(40):
        parts = [word() for _ in range(rng.randrange(60))]
        _, item = rng.choice(items[:12])
        at = rng.randrange(len(parts) + 1)
        texts.append(rng.choice([" ", ", ", "\n-"]).join(parts[:at] + item.upper().split() + parts[at:]))
    rows = decontaminate.benchmark_passages(documents(texts), table(spark, items)).collect()
    for row in rows:
        n_words, n_hit, found = brute_force(texts[row.document.doc_id], items)
        got = row.found
        assert (got.n_words, got.n_hit, got.item_ids) == (n_words, n_hit, [i for i in found if i != "None"])
        inside = [w for s in got.spans for w in WORD.findall(lower(texts[row.document.doc_id][s.start : s.end]))]
        assert len(inside) == n_hit
    assert any(r.found.n_hit for r in rows)


def test_split_benchmark_gives_the_same(spark, documents, monkeypatch):
    # Neighbouring items, so that hits of different parts overlap and touch; copies and texts without words.
    items = [(i, f"item number {i} with words {i * 7}") for i in range(30)] + [(None, "item number"), (40, None)]
    texts = [f"Text; item number {i} with words {i * 7}, item number {i + 1} end" for i in range(0, 40, 3)]
    documents = documents([*texts, texts[2], texts[2], None, "", "?", "nothing", " ".join(texts) * 200])
    whole = decontaminate.benchmark_passages(documents, table(spark, items)).select("document.doc_id", "found")
    expected = sorted(map(str, whole.collect()))
    held = []
    scanner = decontaminate.item_windows
    monkeypatch.setattr(decontaminate, "item_windows", lambda part, n: held.append(len(part)) or scanner(part, n))
    monkeypatch.setattr(decontaminate, "MAX_ITEM_BYTES", 300)
    parts = decontaminate.benchmark_passages(documents, table(spark, items)).select("document.doc_id", "found")
    assert sorted(map(str, parts.collect())) == expected
    # Each part is read on its own, and together they hold every item once.
    assert len(held) > 2 and sum(held) == len(items) and max(held) < len(items)


def test_clean_documents_stay_unchanged(spark, documents):
    long = " ".join(f"w{i}" for i in range(300))
    passage = "this exact question is asked by the benchmark of this test in these words"
    rows = documents([None, passage, long, f"{long} {passage}", f"{passage} {passage} {long}"]).withColumn("found", F.lit(1))
    kept = decontaminate.without_benchmark(rows, table(spark, [(1, passage)]))
    assert kept.columns == rows.columns
    # One passage of 14 words in 314 is under a twentieth, two in 328 are over it.
    assert {r.doc_id for r in kept.collect()} == {0, 2, 3}
    assert decontaminate.without_benchmark(documents([]), table(spark, [])).count() == 0
    assert decontaminate.without_benchmark(rows, table(spark, [])).count() == 5
