"""Mix sources to target sizes and put documents in training order.

Each source has a weight that changes linearly over training. Its integral,
the mean weight, sets the source's share of the mix; its course sets when the
source's words are wanted. A source's documents are laid end to end in a
shuffled but repeatable order; the time by which training has asked for a
document's middle word is its position, and the mix is sorted by position.

Everything is DataFrame operations. Running totals within a source are taken
over slices of about ``SLICE_ROWS`` documents, so a source holding most of the
corpus is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Weights at the start and the end of training, dealt to the sources in turn.
# Their means are 5, 2 and 1: large shares come early, small ones late.
SCHEDULES = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
# Words in the mix for each word of the corpus.
BUDGET = 1.5
# No document is taken more often than this.
MAX_REPEATS = 2
SLICE_ROWS = 10_000
SEED = 17


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; zero for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(
    sizes: DataFrame,
    schedules: Sequence[tuple[float, float]] = SCHEDULES,
    budget: float = BUDGET,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Words wanted from each source: ``source``, ``source_size``, ``documents``, ``target``, ``early``, ``late``.

    ``sizes`` has a row per document with ``source`` and ``size``. Sources are
    ordered by name, null last, and take the schedules in turn. Shares follow
    the mean weights; a target stops at ``max_repeats`` times its source's size
    and the excess goes to the others by weight.

    With sources sorted by the level at which they fill up, the common level
    of the unfilled ones is the highest that any prefix of filled sources
    leaves. The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(schedules)))
    starts, ends = (F.array(*(F.lit(float(s[i])) for s in schedules)) for i in (0, 1))
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
        .withColumn("place", place)
        .withColumn("early", F.get(starts, F.col("place")))
        .withColumn("late", F.get(ends, F.col("place")))
        .withColumn("weight", (F.col("early") + F.col("late")) / 2)
        .withColumn("most", F.col("source_size") * float(max_repeats))
    )
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    level = (
        F.sum("source_size").over(everywhere) * budget - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    ) / F.sum("weight").over(rest)
    return (
        sources.withColumn("level", level)
        .withColumn("target", F.least("most", F.col("weight") * F.max("level").over(everywhere)))
        .select("source", "source_size", "documents", "target", "early", "late")
    )


def mix(documents: DataFrame, keep: Sequence[str], **settings) -> DataFrame:
    """What the mix takes of every document, and when.

    Returns a row per document: ``document`` (a struct of the columns to
    ``keep``), ``size`` in words, ``source_size``, ``target``, ``taken`` (words
    taken, repeats counted) and ``positions`` (one time between 0 and 1 for each
    copy taken, ascending). ``settings`` go to ``source_targets``.

    Whole documents are taken, so a source misses its target by less than the
    size of one document. Null and empty texts have size zero and are never
    taken; a null source is a source of its own. Repeated rows are documents
    like any other. Runs on the same rows agree.
    """
    sized = documents.select(
        F.struct(*keep).alias("document"),
        F.col("source").cast("string").alias("source"),
        word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(SEED), "doc_id").alias("draw"),
    )
    sources = source_targets(sized, **settings)
    slices = F.ceil(F.col("documents") / SLICE_ROWS)
    place = F.shiftrightunsigned("draw", 11) * F.lit(2.0**-53)
    dealt = (
        sized.withColumnRenamed("source", "name")
        .join(sources, F.col("name").eqNullSafe(F.col("source")))
        .drop("name")
        .withColumn("slice", F.floor(place * slices))
    )
    # Words of a source before each slice: a running total over one row per slice.
    key = F.struct("source", "slice")
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        sized.join(sources.select(F.col("source").alias("name"), "documents"), F.col("source").eqNullSafe(F.col("name")))
        .groupBy("source", F.floor(place * slices).alias("slice"))
        .agg(F.sum("size").alias("words"))
        .select(key.alias("slice_key"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("words_before"))
    )
    inside = Window.partitionBy("source", "slice").orderBy("draw", "size")
    middle = (
        F.col("words_before")
        + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))
        - F.col("size") / 2
    )
    passes = F.floor(F.col("target") / F.col("source_size"))
    copies = F.when(
        F.col("size") > 0,
        passes + (F.col("middle") <= F.col("target") - passes * F.col("source_size")).cast("int"),
    ).otherwise(0)

    def position(copy: Column) -> Column:
        # Solves: words wanted by that time = words before the document's middle.
        share = (copy * F.col("source_size") + F.col("middle")) / F.col("target")
        early, late = F.col("early"), F.col("late")
        return (early + late) * share / (early + F.sqrt(early * early + (late * late - early * early) * share))

    return (
        dealt.join(totals, key.eqNullSafe(F.col("slice_key")))
        .withColumn("middle", middle)
        .withColumn("copies", copies.cast("int"))
        .withColumn(
            "positions",
            F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), position))
            .otherwise(F.array().cast("array<double>")),
        )
        .select(
            "document", "size", "source_size", "target",
            (F.col("copies") * F.col("size")).alias("taken"), "positions",
        )
    )


def training_order(documents: DataFrame, **settings) -> DataFrame:
    """The mix itself: a row per copy taken, with the document's columns and ``position``, sorted by it.

    Places are worked out on ids and sizes alone; the texts then move once to
    meet their places and once to be sorted. Of rows that repeat a ``doc_id``,
    one stands for all; rows without a ``doc_id`` go by their text. A column of
    the documents called ``position`` is replaced.
    """
    by_text = F.concat(F.lit("text "), F.xxhash64("text").cast("string"))
    key = F.coalesce(F.col("doc_id").cast("string"), by_text).alias("key")
    places = mix(documents.select(key, "doc_id", "source", "text"), ["key"], **settings)
    places = places.groupBy("document.key").agg(F.flatten(F.collect_list("positions")).alias("positions"))
    texts = documents.select(key, F.struct("*").alias("document")).dropDuplicates(["key"])
    copies = texts.join(places.filter(F.size("positions") > 0), "key").select("document", F.explode("positions").alias("position"))
    columns = [F.col("document")[name].alias(name) for name in documents.columns if name != "position"]
    return copies.select(*columns, "position").orderBy("position", "doc_id")
