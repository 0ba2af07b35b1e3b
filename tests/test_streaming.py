"""Streams reach the same final state as the batch jobs, across restarts and split arrivals."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, data_dir, duckdb_result
from tickerlake.plans import market, news
from tickerlake.session import output_path
from tickerlake.sources.warehouse import Warehouse
from tickerlake.streaming import incremental


@pytest.fixture()
def dirs(spark):
    root = output_path(spark, "stream-test", uuid.uuid4().hex)
    return os.path.join(root, "table"), os.path.join(root, "checkpoint"), root


@pytest.fixture(scope="module")
def odd(spark):
    return Warehouse(spark, data_dir("odd"))


def test_latest_snapshot_stream(spark, odd, dirs):
    table, checkpoint, _ = dirs
    expected = duckdb_result(data_dir("odd"), incremental.LATEST_SNAPSHOT_SQL)
    source = odd.path("fact_coin_metrics")
    assert_same_rows(incremental.latest_snapshot_stream(spark, source, table, checkpoint), expected)
    # A restart finds nothing new and leaves the table unchanged.
    assert_same_rows(incremental.latest_snapshot_stream(spark, source, table, checkpoint), expected)


def test_snapshot_candles_stream_with_late_rows(spark, odd, dirs):
    table, checkpoint, root = dirs
    expected = duckdb_result(data_dir("odd"), incremental.SNAPSHOT_CANDLES_SQL)
    # Arrivals in two files: the second holds rows older than many in the first.
    feed = os.path.join(root, "feed")
    rows = odd.coin_metrics
    rows.filter(F.col("price_usd") >= 1).write.parquet(os.path.join(feed, "part1"))
    first = incremental.snapshot_candles_stream(spark, feed + "/part1", table, checkpoint)
    assert first.count() > 0
    feed_all = os.path.join(root, "feed_all")
    rows.filter(F.col("price_usd") >= 1).write.parquet(feed_all)
    table2, checkpoint2 = os.path.join(root, "t2"), os.path.join(root, "c2")
    incremental.snapshot_candles_stream(spark, feed_all, table2, checkpoint2)
    rows.filter(~(F.col("price_usd") >= 1) | F.col("price_usd").isNull()).write.mode(
        "append"
    ).parquet(feed_all)
    final = incremental.snapshot_candles_stream(spark, feed_all, table2, checkpoint2)
    assert_same_rows(final, expected)


def test_news_upsert_stream(spark, odd, dirs):
    table, checkpoint, _ = dirs
    expected = duckdb_result(data_dir("odd"), news.NEWS_DEDUP_SQL)
    got = incremental.news_upsert_stream(spark, odd.path("fact_news"), table, checkpoint)
    assert_same_rows(got, expected)


def test_news_sentiment_daily_stream_split(spark, odd, dirs):
    table, checkpoint, root = dirs
    expected = duckdb_result(data_dir("odd"), news.SENTIMENT_HISTORY_SQL)
    feed = os.path.join(root, "feed")
    deliveries = odd.news
    cut = deliveries.agg(F.percentile_approx("ingested_at", 0.5)).first()[0]
    deliveries.filter(F.col("ingested_at") <= F.lit(cut)).write.parquet(feed)
    incremental.news_sentiment_daily_stream(spark, feed, table, checkpoint)
    deliveries.filter(F.col("ingested_at") > F.lit(cut)).write.mode("append").parquet(feed)
    got = incremental.news_sentiment_daily_stream(spark, feed, table, checkpoint)
    assert_same_rows(got, expected)
    # Restarting again does not count anything twice.
    assert_same_rows(incremental.news_sentiment_daily_stream(spark, feed, table, checkpoint), expected)


def test_news_mentions_stream(spark, odd, dirs):
    table, checkpoint, _ = dirs
    expected = duckdb_result(data_dir("odd"), news.NEWS_COIN_MENTIONS_SQL)
    got = incremental.news_mentions_stream(
        spark, odd.path("fact_news"), news.market_coins(odd), table, checkpoint
    )
    assert_same_rows(got, expected)


def test_market_daily_totals_stream(spark, odd, dirs):
    table, checkpoint, _ = dirs
    expected = duckdb_result(data_dir("odd"), market.MARKET_DAILY_TOTALS_SQL).drop(
        columns=["day_rank"]
    )
    got = incremental.market_daily_totals_stream(
        spark, odd.path("fact_market_cap"), odd.path("fact_market_volume"),
        odd.market_global, odd.dates, table, checkpoint,
    )
    assert_same_rows(got, expected)


def test_small_batches_reach_the_same_state(spark, odd, dirs, monkeypatch):
    table, checkpoint, root = dirs
    monkeypatch.setattr(incremental, "MAX_FILES_PER_BATCH", 1)
    feed = os.path.join(root, "feed")
    # Four files, taken one per micro-batch.
    odd.news.repartition(4).write.parquet(feed)
    expected = duckdb_result(data_dir("odd"), news.NEWS_DEDUP_SQL)
    got = incremental.news_upsert_stream(spark, feed, table, checkpoint)
    assert_same_rows(got, expected)
