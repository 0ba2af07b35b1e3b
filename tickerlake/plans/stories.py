"""Articles that tell the same story, grouped by the words of their titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.components import component_labels
from tickerlake.operators.similarity import most_words, similar_sets, similarity_links
from tickerlake.plans.news import current_articles
from tickerlake.sources.warehouse import Warehouse

# Words that two titles of one story have in common, in percent of all their words.
COMMON_PERCENT = 70
# In microseconds.
DAY = 24 * 3600 * 1_000_000


def news_stories(wh: Warehouse) -> DataFrame:
    """Each article with its story, and how many articles and sources carry that story.

    Two articles are linked if they appeared at most 24 hours apart and their
    titles share 70 % of their words; linked articles form one story, directly or
    through others. An article without a date or without words in its title is a
    story of its own. ``story_id`` is the story's smallest ``news_id``.
    """
    words = F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower("title"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))))
    hour = F.unix_date(F.to_date("published_on")).cast("long") * 24 + F.hour("published_on")
    second = F.extract(F.lit("SECOND"), "published_on")
    micros = (hour * 60 + F.minute("published_on")) * 60_000_000 + (second * 1_000_000).cast("long")
    articles = current_articles(wh.news).select("news_id", "source_id", words.alias("words"), hour.alias("hour"), micros.alias("at"))
    dated = articles.filter(F.col("at").isNotNull() & (F.size("words") > 0))

    # Articles with the same words are linked anyway, each to the next within a day.
    # Such a run stands for all of them; hours keep a very frequent title apart.
    hours = dated.groupBy("words", "hour").agg(F.min("news_id").alias("id"), F.min("at").alias("start"), F.max("at").alias("end"))
    in_order = Window.partitionBy("words").orderBy("hour")
    breaks = F.coalesce(F.col("start") > F.lag("end").over(in_order) + DAY, F.lit(False)).cast("int")
    day = F.floor(F.col("hour") / 24)
    # An article near a run is near the first or the last article of one of its days.
    opens = F.when(day.eqNullSafe(F.lag(day).over(in_order)), None).otherwise(F.col("start"))
    closes = F.when(day.eqNullSafe(F.lead(day).over(in_order)), None).otherwise(F.col("end"))
    numbered = hours.withColumns({"broken": breaks, "opens": opens, "closes": closes}).withColumn("run", F.sum("broken").over(in_order))
    runs = numbered.groupBy("words", "run").agg(
        F.min("id").alias("id"), F.min("start").alias("start"), F.max("end").alias("end"), F.collect_list("hour").alias("hours"),
        F.array_union(F.collect_list("opens"), F.collect_list("closes")).alias("moments"),
    ).checkpoint()

    # Titles of usual length are linked without a list of all pairs, longer ones with any other by pairs.
    longest = most_words(COMMON_PERCENT)
    moments = runs.filter(F.size("words") <= longest).select("id", "words", F.explode("moments").alias("at"))
    near = (F.col("b_start") <= F.col("a_end") + DAY) & (F.col("a_start") <= F.col("b_end") + DAY)
    days = tuple(((at - F.pmod(at, F.lit(DAY))) / DAY).cast("long") for at in (F.col("start"), F.col("end") + DAY))
    pairs = similar_sets(runs.select("id", "words", "start", "end"), COMMON_PERCENT, near, days, over=longest)
    links = similarity_links(moments, COMMON_PERCENT, DAY).unionByName(pairs)
    stories = runs.join(component_labels(links), F.col("id") == F.col("node"), "left")
    stories = stories.select("words", F.explode("hours").alias("hour"), F.coalesce("component", "id").alias("story_id"))

    told = articles.join(stories, ["words", "hour"], "left")
    told = told.select("news_id", "source_id", F.coalesce("story_id", "news_id").alias("story_id"))
    counts = told.groupBy("story_id").agg(
        F.count("*").alias("articles"), F.count_distinct(F.lower("source_id")).alias("sources")
    )
    return told.join(counts, "story_id").select("news_id", "story_id", "articles", "sources")
