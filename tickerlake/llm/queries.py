"""The corpus operators applied to the tables of a corpus folder.

Every function takes ``(spark, folder)`` and returns one result for the whole
table, with the parameters used in production. Tokenizer files are read from the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import alignment, byte_repeats, decontaminate, language, language_model, mixing, nearest, personal_data, quality, simhash, token_counts, word_repeats
from tickerlake.llm.common import read_table


def fold(folds: int) -> Column:
    """A document's fold, a stable number below ``folds`` made from its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language and language spans of every document, learnt from two of three labelled ones."""
    documents = read_table(spark, folder, "documents")
    model = language.learn(documents.filter(fold(3) != 1))
    found = documents.select(
        "doc_id", (fold(3) == 1).alias("held_out"), language.identified(F.col("text"), model).alias("found")
    )
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of the rules' spans, and all spans."""
    documents = read_table(spark, folder, "documents")
    found = documents.select("doc_id", personal_data.personal_spans(F.col("text")).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    order = F.array(*(F.lit(kind) for kind in personal_data.KINDS))
    by_start = F.array_sort(
        F.transform(
            F.concat("found.base", "found.added"),
            lambda s: F.struct(s.start.alias("start"), F.array_position(order, s.kind).alias("place"), s.end.alias("end"), s.kind.alias("kind")),
        )
    )

    def count_of(kind: str) -> Column:
        return F.size(F.filter("found.base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count_of, personal_data.KINDS),
        F.sha2(listed(F.col("found.base")), 256).alias("base_sha256"),
        listed(by_start).alias("spans"),
        F.size("found.added").cast("long").alias("n_added"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether to keep it: well written and not toxic."""
    documents = read_table(spark, folder, "documents")
    insults = quality.insult_weights(documents, read_table(spark, folder, "labels"))
    found = documents.select("doc_id", quality.judged(F.col("text"), quality.learn(documents), insults).alias("found"))
    keep = (F.col("found.score") >= 0.5) & (F.col("found.toxicity") < quality.TOXIC_FROM)
    return found.select("doc_id", "found.score", "found.insults", "found.toxicity", keep.alias("keep"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model learnt from nine of ten documents."""
    found = language_model.score_texts(read_table(spark, folder, "documents"), learn_from=fold(10) != 0)
    return found.select(
        "doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the training mix takes of every document, in training order."""
    mixed = mixing.mix(read_table(spark, folder, "documents"), ["doc_id"])
    return mixed.select(
        "document.doc_id", "size", "source_size", "target", "taken", "positions"
    ).orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages inside every document, and whether they make it contaminated."""
    found = decontaminate.benchmark_passages(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return found.select(
        "document.doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.item_ids", ","), 256).alias("items_sha256"),
        decontaminate.contaminated().alias("contaminated"),
        "found.spans",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, searched among all."""
    return nearest.nearest(read_table(spark, folder, "embeddings"), is_query=F.col("vec_id") % 20 == 0, k=20)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that occur again."""
    found = byte_repeats.without_repeats(read_table(spark, folder, "documents"), length=200)
    removed = F.col("n_bytes") - F.octet_length("kept")
    return found.select(
        "doc_id", "n_bytes", removed.cast("long").alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 20 words that occur earlier."""
    found = word_repeats.without_repeats(read_table(spark, folder, "documents"), words=20)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, run: total + run["last"] - run["first"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    found = alignment.aligned(read_table(spark, folder, "documents"), *files, digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document, and whether it exceeds a context of 1024."""
    count = token_counts.token_count(F.col("text"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = read_table(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count.alias("n_tokens")
    )
    return found.withColumn("over_limit", F.col("n_tokens") > 1024)
