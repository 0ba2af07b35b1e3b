import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerlake.llm import quality


def test_measures_equal_plain_counts():
    texts = [b"", b" \n", b"The the the cat", b"A|B ### ++", "Été étendu  É".encode(), b"extraordinarily long"]
    found = quality.measures(texts)
    for text, row in zip(texts, found):
        words = text.split()
        n = len(words)
        letters = [c for c in text.decode() if c.isascii() and c.isalpha()]
        expected = [
            sum(chr(c) in "|#+" for c in text) / len(text) if text else np.nan,
            sum(c.isupper() for c in letters) / len(letters) if letters else np.nan,
            sum(a == b for a, b in zip(words, words[1:])) / n if n else np.nan,
            sum(len(w.decode()) > 12 for w in words) / n if n else np.nan,
            len(set(words)) / n if n else np.nan,
            n,
        ]
        assert np.allclose(row, expected, equal_nan=True)


def test_looped_texts_are_poor_at_every_length():
    # A looped text, made up for this test.
    looped = ("the same ten words come back in every single line\n" * 3000).split(" ")
    varied = [f"word{i % 400}" for i in range(20_000)]
    rule = list(quality.RULES).index("varied")
    for n in (500, 501, 1200, 20_000):
        found = quality.votes(quality.measures([" ".join(words[:n]).encode() for words in (looped, varied)]))
        assert found[:, rule].tolist() == [quality.POOR, quality.GOOD]


def test_label_model_finds_the_rules_accuracies():
    rng = np.random.default_rng(1)
    good = rng.random(50_000) < 0.8
    accuracy = [0.6, 0.7, 0.5]
    votes = np.stack([np.where(good, 1, np.where(rng.random(len(good)) < a, 0, 1)) for a in accuracy], axis=1)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = quality.LabelModel.estimate(patterns, counts)
    assert model.good_share == pytest.approx(0.8, abs=0.05)
    assert model.chances[:, quality.POOR, quality.POOR] == pytest.approx(accuracy, abs=0.1)


def test_label_model_learns_that_a_rule_is_unreliable():
    rng = np.random.default_rng(1)
    good = rng.random(50_000) < 0.8
    faults = [np.where(~good & (rng.random(len(good)) < a), 0, 1) for a in (0.6, 0.7, 0.5)]
    votes = np.stack([*faults, np.where(rng.random(len(good)) < 0.1, 0, 1)], axis=1)
    model = quality.LabelModel.estimate(*np.unique(votes, axis=0, return_counts=True))
    assert np.mean((model.posterior(votes) >= 0.5) == good) > 0.98


def test_no_votes_against_clean_texts_of_other_scripts():
    texts = [
        "今天天气很好，我们一起去公园散步，看见许多孩子在湖边放风筝。",
        "昨日は友達と一緒に京都へ行って、古いお寺を見ました。",
        "วันนี้อากาศดีมาก เราไปเดินเล่นที่สวนสาธารณะด้วยกัน",
        "Правительство опубликовало подробности нового соглашения между соседними областями.",
        "Σήμερα περπατήσαμε μαζί στην παραλία και μιλήσαμε για τα ταξίδια μας.",
    ]
    measured = quality.measures([text.encode() for text in texts])
    assert (quality.votes(measured) != quality.POOR).all()
    assert np.isnan(measured[:3, -1]).all() and (measured[3:, -1] > 5).all()


def test_agrees_with_labels_never_shown(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scorer = quality.learn(documents)
    insults = quality.insult_weights(documents, labels.filter(F.col("doc_id") % 4 != 0))
    held_out = documents.join(labels.filter(F.col("doc_id") % 4 == 0), "doc_id")
    rows = held_out.select("quality", "toxic", quality.judged(F.col("text"), scorer, insults).alias("j")).collect()
    assert np.mean([(r.j.score >= 0.5) == r.quality for r in rows]) >= 0.97
    assert np.mean([(r.j.insults > 0) == r.toxic for r in rows]) >= 0.97
    assert np.mean([r.j.insults > 0 for r in rows if r.toxic]) >= 0.9
    assert np.mean([(r.j.toxicity >= quality.TOXIC_FROM) == r.toxic for r in rows]) >= 0.97
    assert np.mean([r.j.toxicity >= quality.TOXIC_FROM for r in rows if r.toxic]) >= 0.9
    # Long clean texts, made up for this test from clean ones and one harsh word.
    clean = held_out.filter("toxic = 0 and quality = 1").orderBy("doc_id").limit(400)
    groups = clean.groupBy((F.col("doc_id") % 10).alias("g")).agg(F.array_join(F.collect_list("text"), " ").alias("text"))
    long = groups.select(quality.judged(F.concat("text", F.lit(" trash")), scorer, insults).alias("j")).collect()
    assert all(r.j.insults > 0 and r.j.toxicity < quality.TOXIC_FROM for r in long)


def test_labels_without_both_kinds_add_no_insults(spark, documents):
    labels = spark.createDataFrame([(0, 0), (1, None)], "doc_id long, toxic int")
    listed = quality.insult_weights(documents(["a", "b"]), labels)
    assert len(listed) == len(quality.INSULTS) == len(quality.insult_weights(documents([]), labels.limit(0)))


def test_odd_rows(documents):
    # The insults are made up for this test.
    rows = documents([None, "", "You IDIOT, idiots! trash-talk", "word " * 50_000, "Plain words in a plain text, nothing more."] * 2)
    rows = rows.withColumn("score", F.lit("x"))
    scorer = quality.learn(rows)
    found = {r.doc_id: r.j for r in rows.select("doc_id", quality.judged(F.col("text"), scorer).alias("j")).collect()}
    assert found[0] == found[1] == (0.0, 0, 0.0) and found[2].insults == 2 and found[4].insults == 0
    assert found[3].score < 0.5
    assert quality.learn(documents([])).bias == 0 and quality.learn(documents([None])).bias == 0
