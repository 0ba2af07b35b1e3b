"""News jobs: sentiment, latest articles, coin mentions, quarantine and de-duplication.

Each delivery of an article is a row; repeated deliveries count separately
unless a job merges them by ``news_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.expressions import (
    contains_pattern,
    round_half_up,
    sentiment_label,
    sentiment_score,
)
from tickerlake.operators.asof import newest_within
from tickerlake.operators.merge import key_range, merge_by_key
from tickerlake.operators.ranking import top_k, top_per_key
from tickerlake.operators.textmatch import pattern_mentions
from tickerlake.sources.warehouse import Warehouse

LATEST_NEWS_N = 20
COIN_NEWS_N = 10
NEWS_COLUMNS = [
    "news_id", "title", "published_on", "url", "source_id", "sentiment", "score", "keywords",
]
# Fields a served news item must carry, in report order.
REQUIRED_NEWS_FIELDS = ("title", "published_on", "url")


def newest_first() -> list:
    """Newest first, undated deliveries before any date; the rest is a fixed tie-break."""
    return [
        F.col("published_on").desc_nulls_first(),
        F.col("news_id").desc(),
        F.col("ingested_at").desc_nulls_last(),
        F.col("score").desc_nulls_last(),
        F.col("sentiment").desc_nulls_last(),
    ]


def _scored(news: DataFrame) -> DataFrame:
    return news.filter(F.col("published_on").isNotNull()).select(
        F.to_date("published_on").alias("date"),
        sentiment_score(F.col("sentiment")).alias("_score"),
    )


def _summarise(grouped) -> DataFrame:
    return grouped.agg(
        F.count(F.lit(1)).alias("articles"),
        F.avg("_score").alias("_mean"),
    )


def market_sentiment(wh: Warehouse) -> DataFrame:
    """Mean label score of the latest news day, rounded to 4 decimals, and its label.

    The latest day comes from the largest ``published_on``; only that day's
    deliveries are read after it (the range filter reaches the scan). No dated
    article gives (NULL, 'Neutral').
    """
    news = wh.news
    # The whole bound is computed inside the subquery, so that it reaches the scan as a value.
    day_start = news.agg(F.to_date(F.max("published_on")).cast("timestamp_ntz")).scalar()
    day = news.filter(F.col("published_on") >= day_start)
    stats = _summarise(_scored(day).groupBy())
    return stats.select(
        round_half_up(F.col("_mean"), 4).alias("average_sentiment_score"),
        sentiment_label(F.col("_mean")).alias("market_sentiment_label"),
    )


def sentiment_history(wh: Warehouse) -> DataFrame:
    """Daily article count, mean label score and label for every day with dated news."""
    stats = _summarise(_scored(wh.news).groupBy("date"))
    return stats.select(
        "date",
        F.col("articles").cast("bigint").alias("articles"),
        round_half_up(F.col("_mean"), 4).alias("average_sentiment_score"),
        sentiment_label(F.col("_mean")).alias("market_sentiment_label"),
    ).orderBy("date")


def latest_news(wh: Warehouse, n: int = LATEST_NEWS_N) -> DataFrame:
    """The ``n`` newest deliveries, undated ones first, stored values passed through."""
    return top_k(wh.news, newest_first(), n).select(*NEWS_COLUMNS).orderBy(*newest_first())


def market_coins(wh: Warehouse) -> DataFrame:
    """Every distinct coin id of the snapshot table (one column scan, partially aggregated)."""
    return wh.coin_metrics.select("coin_id").distinct()


def news_coin_mentions(wh: Warehouse) -> DataFrame:
    """Every (coin, article) where the article's title or keywords contain the coin id.

    Repeated deliveries of an article give one row; the flags tell which side
    matched in some delivery.
    """
    texts = wh.news.select("news_id", "title", "keywords")
    pairs = pattern_mentions(texts, ["title", "keywords"], market_coins(wh))
    return pairs.groupBy("coin_id", "news_id").agg(
        F.max("title_match").alias("in_title"),
        F.max("keywords_match").alias("in_keywords"),
    )


def coin_news(
    wh: Warehouse, coin_id: str | None = None, n: int = COIN_NEWS_N
) -> DataFrame:
    """Per coin, its ``n`` newest deliveries whose title or keywords contain the coin id."""
    news = wh.news
    if coin_id is not None:
        needle = F.lit(coin_id)
        hits = news.filter(
            contains_pattern(F.col("title"), needle)
            | contains_pattern(F.col("keywords"), needle)
        ).withColumn("coin_id", needle)
        top = top_k(hits, newest_first(), n)
    else:
        texts = news.select(*NEWS_COLUMNS, "ingested_at")
        hits = pattern_mentions(texts, ["title", "keywords"], market_coins(wh))
        top = top_per_key(hits, "coin_id", newest_first(), n)
    return top.select("coin_id", *NEWS_COLUMNS).orderBy(
        F.col("coin_id"), *newest_first()[:2]
    )


def news_price_reaction(wh: Warehouse) -> DataFrame:
    """How the price of each mentioned coin moved in the 24 hours after an article.

    An article counts from its earliest ``published_on``, with the sentiment of
    its latest delivery. ``price_before`` is the newest price of the 24 hours up
    to then, ``price_after`` that of the 24 hours after.
    """
    articles = wh.news.groupBy("news_id").agg(
        F.min("published_on").alias("published_on"),
        F.max_by(sentiment_score(F.col("sentiment")), F.struct("ingested_at", "sentiment")).cast("int").alias("sentiment_score"),
    )
    mentions = news_coin_mentions(wh).select("coin_id", "news_id")
    dated = mentions.join(articles.filter(F.col("published_on").isNotNull()), "news_id")
    prices = wh.coin_metrics.filter(F.col("price_usd") > 0).select("coin_id", F.col("api_timestamp").alias("at"), "price_usd")
    # Both prices are the newest one at some moment: that of the article, and a day later.
    moments = dated.withColumn("days", F.explode(F.array(F.lit(0), F.lit(1))))
    moments = moments.withColumn("at", F.col("published_on") + F.make_dt_interval("days"))
    found = newest_within(moments, prices, "coin_id", "price_usd")

    def price(days: int):
        return F.max(F.when(F.col("days") == days, F.col("price_usd")))

    reactions = found.groupBy("coin_id", "news_id", "published_on", "sentiment_score").agg(
        price(0).alias("price_before"), price(1).alias("price_after")
    )
    change = (F.col("price_after") - F.col("price_before")) / F.col("price_before") * 100
    return reactions.withColumn("change_pct", change)


def news_item_violations(wh: Warehouse) -> DataFrame:
    """Deliveries that cannot be served: required fields missing, named in order."""
    news = wh.news
    missing = F.concat_ws(
        ",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_NEWS_FIELDS]
    )
    broken = F.lit(False)
    for c in REQUIRED_NEWS_FIELDS:
        broken = broken | F.col(c).isNull()
    return news.filter(broken).select("news_id", "ingested_at", missing.alias("missing"))


def servable_news(wh: Warehouse) -> DataFrame:
    """Deliveries that carry every required field (the complement of the quarantine)."""
    ok = F.lit(True)
    for c in REQUIRED_NEWS_FIELDS:
        ok = ok & F.col(c).isNotNull()
    return wh.news.filter(ok)


def latest_delivery_first() -> list:
    """Latest delivery first; the other columns fix the choice among equal ``ingested_at``."""
    return [
        F.col("ingested_at").desc_nulls_last(),
        F.col("published_on").desc_nulls_last(),
        F.col("score").desc_nulls_last(),
        F.col("sentiment").desc_nulls_last(),
        F.col("title").desc_nulls_last(),
        F.col("url").desc_nulls_last(),
        F.col("source_id").desc_nulls_last(),
        F.col("keywords").desc_nulls_last(),
    ]


def current_articles(deliveries: DataFrame) -> DataFrame:
    """One row per ``news_id``: its latest delivery."""
    return top_per_key(deliveries, "news_id", latest_delivery_first())


def news_dedup(wh: Warehouse) -> DataFrame:
    """The merged news table: one current row per article, latest delivery winning."""
    return current_articles(wh.news).select(*NEWS_COLUMNS, "ingested_at")


_SCORE_SQL = """CASE WHEN upper(sentiment) = 'POSITIVE' THEN 1
  WHEN upper(sentiment) = 'NEGATIVE' THEN -1 ELSE 0 END"""

_LABEL_SQL = """CASE WHEN avg(s) >= 0.05 THEN 'Positive'
  WHEN avg(s) <= -0.05 THEN 'Negative' ELSE 'Neutral' END"""

# Reference SQL (DuckDB) for the jobs above.
MARKET_SENTIMENT_SQL = f"""
SELECT CAST(round(CAST(avg(s) AS DECIMAL(38, 10)), 4) AS DOUBLE) AS average_sentiment_score,
  {_LABEL_SQL} AS market_sentiment_label
FROM (
  SELECT {_SCORE_SQL} AS s FROM fact_news
  WHERE CAST(published_on AS DATE) =
    (SELECT max(CAST(published_on AS DATE)) FROM fact_news WHERE published_on IS NOT NULL)
) t
"""

SENTIMENT_HISTORY_SQL = f"""
SELECT d AS date, CAST(count(*) AS BIGINT) AS articles,
  CAST(round(CAST(avg(s) AS DECIMAL(38, 10)), 4) AS DOUBLE) AS average_sentiment_score,
  {_LABEL_SQL} AS market_sentiment_label
FROM (SELECT CAST(published_on AS DATE) AS d, {_SCORE_SQL} AS s
      FROM fact_news WHERE published_on IS NOT NULL) t
GROUP BY d ORDER BY d
"""

_NEWEST_FIRST_SQL = """published_on DESC NULLS FIRST, news_id DESC,
  ingested_at DESC NULLS LAST, score DESC NULLS LAST, sentiment DESC NULLS LAST"""

LATEST_NEWS_SQL = f"""
SELECT news_id, title, published_on, url, source_id, sentiment, score, keywords
FROM fact_news ORDER BY {_NEWEST_FIRST_SQL} LIMIT {LATEST_NEWS_N}
"""

_MATCHES_SQL = """
WITH coins AS (SELECT DISTINCT coin_id FROM fact_coin_metrics),
hits AS (
  SELECT c.coin_id, n.*,
    coalesce(lower(n.title) LIKE '%' || lower(c.coin_id) || '%', false) AS t_hit,
    coalesce(lower(n.keywords) LIKE '%' || lower(c.coin_id) || '%', false) AS k_hit
  FROM coins c, fact_news n
)
"""

NEWS_COIN_MENTIONS_SQL = _MATCHES_SQL + """
SELECT coin_id, news_id, bool_or(t_hit) AS in_title, bool_or(k_hit) AS in_keywords
FROM hits WHERE t_hit OR k_hit GROUP BY coin_id, news_id
"""

COIN_NEWS_SQL = _MATCHES_SQL + f""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY {_NEWEST_FIRST_SQL}) AS rn
  FROM hits WHERE t_hit OR k_hit
)
SELECT coin_id, news_id, title, published_on, url, source_id, sentiment, score, keywords
FROM ranked WHERE rn <= {COIN_NEWS_N}
ORDER BY coin_id, published_on DESC NULLS FIRST, news_id DESC
"""

NEWS_PRICE_REACTION_SQL = _MATCHES_SQL + f""",
articles AS (
  SELECT news_id, min(published_on) AS published_on,
    CAST(arg_max({_SCORE_SQL}, (ingested_at, coalesce(sentiment, ''))) AS INTEGER) AS sentiment_score
  FROM fact_news GROUP BY news_id
), pairs AS (
  SELECT DISTINCT coin_id, news_id FROM hits WHERE t_hit OR k_hit
), prices AS (
  SELECT coin_id, api_timestamp AS at, max(price_usd) AS price
  FROM fact_coin_metrics WHERE price_usd > 0 AND api_timestamp IS NOT NULL GROUP BY ALL
), reactions AS (
  SELECT p.coin_id, p.news_id, a.published_on, a.sentiment_score,
    arg_max(s.price, s.at) FILTER (s.at <= a.published_on) AS price_before,
    arg_max(s.price, s.at) FILTER (s.at > a.published_on) AS price_after
  FROM pairs p JOIN articles a USING (news_id)
  LEFT JOIN prices s ON s.coin_id = p.coin_id
    AND s.at > a.published_on - INTERVAL 24 HOURS AND s.at <= a.published_on + INTERVAL 24 HOURS
  WHERE a.published_on IS NOT NULL GROUP BY ALL
)
SELECT *, (price_after - price_before) / price_before * 100 AS change_pct FROM reactions
"""

NEWS_ITEM_VIOLATIONS_SQL = """
SELECT news_id, ingested_at,
  concat_ws(',', CASE WHEN title IS NULL THEN 'title' END,
    CASE WHEN published_on IS NULL THEN 'published_on' END,
    CASE WHEN url IS NULL THEN 'url' END) AS missing
FROM fact_news
WHERE title IS NULL OR published_on IS NULL OR url IS NULL
"""

NEWS_DEDUP_SQL = """
SELECT news_id, title, published_on, url, source_id, sentiment, score, keywords, ingested_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY news_id ORDER BY ingested_at DESC NULLS LAST,
    published_on DESC NULLS LAST, score DESC NULLS LAST, sentiment DESC NULLS LAST,
    title DESC NULLS LAST, url DESC NULLS LAST, source_id DESC NULLS LAST,
    keywords DESC NULLS LAST) AS rn
  FROM fact_news
) t WHERE rn = 1
"""


def upsert_news(spark, deliveries: DataFrame, table_dir: str) -> DataFrame:
    """Upsert deliveries into the news table keyed by ``news_id`` (latest delivery wins).

    The table is partitioned by ranges of ``news_id``: ids grow, so a batch of
    new articles touches the last ranges only.
    """
    incoming = deliveries.select(*NEWS_COLUMNS, "ingested_at").withColumn(
        "id_range", key_range("news_id")
    )
    merged = merge_by_key(
        spark, table_dir, incoming, ["news_id"], latest_delivery_first(), "id_range"
    )
    return merged.select(*NEWS_COLUMNS, "ingested_at")


def quarantine_news(wh: Warehouse, quarantine_dir: str, served_dir: str) -> DataFrame:
    """Write unservable deliveries to ``quarantine_dir`` and the rest to ``served_dir``.

    Both folders are replaced on every run; returns the quarantine as written.
    """
    news_item_violations(wh).write.mode("overwrite").parquet(quarantine_dir)
    servable_news(wh).write.mode("overwrite").parquet(served_dir)
    return wh.spark.read.parquet(quarantine_dir)
