"""Publishing entry points: recompute every dashboard or coin-page result and write it.

Each result is written as JSON records of its response schema to its own
folder (replaced on every run); rows breaking a schema's required fields are
reported beside it. The returned DataFrame lists each published result with
the number of rows written. Results are independent Spark jobs, submitted from
a few threads of the Spark driver so the cluster runs them side by side.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tickerlake.plans import market, news, prices, rankings
from tickerlake.plans.quality import require_declared_schemas
from tickerlake.sources.schemas import RESPONSE_SCHEMAS
from tickerlake.sources.sinks import publish_records, relaxed
from tickerlake.sources.warehouse import Warehouse

PUBLISHED = StructType([
    StructField("output", StringType(), False),
    StructField("rows", LongType(), False),
])

# Concurrent Spark jobs submitted by one refresh.
PARALLEL_JOBS = 4


PRICE_TABLES = ("dim_dates", "fact_price_history")
COIN_PAGE_TABLES = (*PRICE_TABLES, "fact_coin_metrics", "fact_news")
DASHBOARD_TABLES = (
    *COIN_PAGE_TABLES, "dim_coin_mapping", "dim_currencies",
    "fact_market_global", "fact_market_cap", "fact_market_volume",
)


def _publish_all(
    wh: Warehouse, out_dir: str, results: list[tuple], tables: tuple[str, ...], partition_by=None
) -> DataFrame:
    """Publish the results once the stored ``tables`` they read have the declared schemas."""
    spark = wh.spark
    if wh.root is not None:
        require_declared_schemas(wh, [t for t in tables if t not in wh.supplied])

    def publish(item):
        name, build, schema = item
        return name, publish_records(
            spark, build(), schema, os.path.join(out_dir, name), partition_by
        )

    with ThreadPoolExecutor(max_workers=PARALLEL_JOBS) as pool:
        counts = list(pool.map(publish, results))
    return spark.createDataFrame(counts, PUBLISHED)


def dashboard_refresh(wh: Warehouse, out_dir: str) -> DataFrame:
    """Recompute and publish every dashboard result under ``out_dir/<job name>``.

    The three cap-growth figures share one pass over the daily cap totals: the
    single row holding them is computed once and kept in memory (one row, so
    caching is bounded), then published as three results.
    """
    gainer = RESPONSE_SCHEMAS["gainers"]
    cap_figures = market.cap_growth_figures(wh).cache()
    cap_figures.count()
    results = [
        ("top_coins", lambda: rankings.top_coins(wh), RESPONSE_SCHEMAS["top_coins"]),
        ("sparklines", lambda: prices.sparklines(wh), RESPONSE_SCHEMAS["sparklines"]),
        ("gainers_1d", lambda: rankings.gainers_1d(wh), gainer),
        ("gainers_7d", lambda: rankings.gainers_7d(wh), gainer),
        ("gainers_30d", lambda: rankings.gainers_30d(wh), gainer),
        ("market_change_reported", lambda: market.market_change_reported(wh),
         RESPONSE_SCHEMAS["market_change_reported"]),
        ("volume_growth", lambda: market.volume_growth(wh), RESPONSE_SCHEMAS["volume_growth"]),
        ("market_sentiment", lambda: news.market_sentiment(wh),
         RESPONSE_SCHEMAS["market_sentiment"]),
        ("cap_growth_1d", lambda: cap_figures.select("change_pct_market_cap_calc"),
         RESPONSE_SCHEMAS["cap_growth_1d"]),
        ("cap_growth_7d", lambda: cap_figures.select("change_pct_market_7d"),
         RESPONSE_SCHEMAS["cap_growth_7d"]),
        ("cap_growth_30d", lambda: cap_figures.select("change_pct_market_30d"),
         RESPONSE_SCHEMAS["cap_growth_30d"]),
        ("latest_news", lambda: news.latest_news(wh), RESPONSE_SCHEMAS["news_item"]),
    ]
    try:
        return _publish_all(wh, out_dir, results, DASHBOARD_TABLES)
    finally:
        cap_figures.unpersist()


def coin_pages_refresh(wh: Warehouse, out_dir: str, start_date) -> DataFrame:
    """Recompute and publish all coin-page results, each partitioned by coin."""
    candle = RESPONSE_SCHEMAS["price_candle"]
    granular = StructType([StructField("granularity", StringType(), False), *candle.fields])
    coin_news_schema = StructType(
        [StructField("coin_id", StringType(), False), *RESPONSE_SCHEMAS["news_item"].fields]
    )
    results = [
        ("coin_metrics", lambda: prices.coin_metrics(wh), RESPONSE_SCHEMAS["coin_metrics"]),
        ("candles_all_granularities",
         lambda: prices.tagged_candles(wh, start_date), granular),
        ("coin_sparkline", lambda: prices.coin_sparkline(wh),
         RESPONSE_SCHEMAS["coin_sparkline"]),
        ("coin_news", lambda: news.coin_news(wh), coin_news_schema),
    ]
    return _publish_all(wh, out_dir, results, COIN_PAGE_TABLES, partition_by="coin_id")


def write_candles(wh: Warehouse, out_dir: str, start_date) -> DataFrame:
    """Write each granularity to its own folder, partitioned by coin, and read all of them back."""
    candle = RESPONSE_SCHEMAS["price_candle"]
    results = [
        (name, lambda name=name: prices.candles(wh, name, start_date), candle)
        for name in prices.GRANULARITIES
    ]
    _publish_all(wh, out_dir, results, PRICE_TABLES, partition_by="coin_id")
    # Coins are read as text: '007' stays '007'.
    schema = relaxed(candle)
    parts = [
        wh.spark.read.schema(schema).json(os.path.join(out_dir, name)).select(
            F.lit(name).alias("granularity"), *schema.fieldNames()
        )
        for name in prices.GRANULARITIES
    ]
    return reduce(DataFrame.unionByName, parts)


def candles_by_granularity(wh: Warehouse, out_dir: str, start_date) -> DataFrame:
    """Write the candles of every granularity and report what each coin's part holds."""
    return write_candles(wh, out_dir, start_date).groupBy("granularity", "coin_id").agg(
        F.count("*").alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )


def publish_top_coins(wh: Warehouse, out_dir: str) -> DataFrame:
    """Publish the ranking as records of its response schema and return them, by rank."""
    schema = RESPONSE_SCHEMAS["top_coins"]
    path = os.path.join(out_dir, "top_coins")
    publish_records(wh.spark, rankings.top_coins(wh), schema, path)
    return wh.spark.read.schema(relaxed(schema)).json(path).orderBy("rank")


def publish_candles(wh: Warehouse, out_dir: str, start_date) -> DataFrame:
    """Write each granularity to its own folder (partitioned by coin) and return all of them."""
    return write_candles(wh, out_dir, start_date).orderBy("granularity", "coin_id", "date")
