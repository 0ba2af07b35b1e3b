"""Corpus preparation: from raw documents to an ordered training mix.

The stages run one after another. Each reads what the one before it wrote, so a
lost executor costs at most the stage at hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tickerlake.llm import decontaminate, language, mixing, personal_data, simhash
from tickerlake.llm.common import read_table
from tickerlake.session import output_path


def in_some_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not text in any language, judged by those with a known one, and name missing languages."""
    return language.in_some_language(docs, language.learn(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_of_each(docs, shingle_words=3, max_bits=2)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by benchmark questions and answers."""
    return decontaminate.without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.redacted(docs)


def in_training_order(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target sizes and put the documents in training order."""
    return mixing.training_order(docs)


STAGES = [
    ("language", in_some_language),
    ("near_duplicates", without_near_duplicates),
    ("benchmark", without_benchmark_passages),
    ("personal_data", without_personal_data),
    ("mix", in_training_order),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder and return the training mix."""
    docs = read_table(spark, sf_dir, "documents")
    folder = output_path(spark, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        path = f"{folder}/{name}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
