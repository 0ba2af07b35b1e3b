import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture
def folder(spark, documents, tmp_path):
    plain = [f"This is text number {i} about topic{i} and topic{i * 7}, told in {i} plain words." * (1 + i % 3) for i in range(60)]
    # Contacts made up for this test.
    plain[5] += " Write to jo@mail.example.com."
    passage = "which of the following thirteen or more words is never seen outside of this benchmark"
    texts = [*plain, plain[7], plain[7].upper(), "123 456", None, "", passage]
    rows = documents([(i, t, "en" if i % 2 else None, f"s{i % 4}", None) for i, t in enumerate(texts)])
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_every_decision_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    everything = set(range(66))
    assert left[0] == everything - {62, 63, 64}
    # Of the text, its copy and its capitals, the first stays.
    assert not left[1] & {60, 61} and 7 in left[1] and 65 in left[1]
    assert left[2] == left[3] == left[1] - {65}
    assert "<email>" in docs.filter("doc_id = 5").first().text


def test_run_orders_the_mix(spark, folder):
    mixed = corpus_pipeline.run(spark, folder)
    rows = mixed.select("doc_id", "position").collect()
    assert {"text", "lang", "source", "n_chars"} < set(mixed.columns)
    assert len(rows) > 40 and all(0 <= r.position <= 1 for r in rows)


def test_odd_and_empty_tables(spark, documents, tmp_path):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert corpus_pipeline.run(spark, odd).count() > 500
    documents([]).withColumn("found", F.lit(1)).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
