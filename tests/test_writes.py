"""Jobs that write: merges and upserts are idempotent, publishing replaces, exports are complete."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, data_dir, duckdb_result
from tickerlake.plans import news, portfolio, prices, quality
from tickerlake.plans.refresh import coin_pages_refresh, dashboard_refresh
from tickerlake.session import output_path
from tickerlake.sources.export import export_warehouse, exported_warehouse
from tickerlake.sources.warehouse import Warehouse


@pytest.fixture()
def fresh_dir(spark):
    return output_path(spark, "test", uuid.uuid4().hex)


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(spark, data_dir("odd"))


def test_snapshot_merge_is_idempotent(spark, wh, fresh_dir):
    table = os.path.join(fresh_dir, "snapshots")
    quarantine = os.path.join(fresh_dir, "quarantine")
    expected = duckdb_result(data_dir("odd"), quality.SNAPSHOT_DEDUP_SQL)
    first = quality.merge_snapshots(spark, wh.coin_metrics, table, quarantine)
    assert_same_rows(first, expected)
    # Merging again, or merging only a part of the input, changes nothing.
    assert_same_rows(quality.merge_snapshots(spark, wh.coin_metrics, table, quarantine), expected)
    part = wh.coin_metrics.filter(F.col("coin_id") < "m")
    assert_same_rows(quality.merge_snapshots(spark, part, table, quarantine), expected)
    # The quarantine holds the timestamp-less rows of the latest merge.
    assert spark.read.parquet(quarantine).count() == part.filter(
        F.col("api_timestamp").isNull()
    ).count()


def test_bar_merge_is_idempotent(spark, wh, fresh_dir):
    expected = duckdb_result(data_dir("odd"), quality.PRICE_BAR_DEDUP_SQL)
    assert_same_rows(quality.merge_bars(spark, wh.price_history, fresh_dir), expected)
    assert_same_rows(quality.merge_bars(spark, wh.price_history, fresh_dir), expected)


def test_news_upsert_latest_delivery_wins(spark, wh, fresh_dir):
    expected = duckdb_result(data_dir("odd"), news.NEWS_DEDUP_SQL)
    deliveries = wh.news
    cut = deliveries.agg(F.percentile_approx("ingested_at", 0.5)).first()[0]
    older = deliveries.filter(F.col("ingested_at") <= F.lit(cut))
    newer = deliveries.filter(F.col("ingested_at") > F.lit(cut))
    news.upsert_news(spark, older, fresh_dir)
    after_both = news.upsert_news(spark, newer, fresh_dir)
    assert_same_rows(after_both, expected)
    # Older deliveries arriving again leave the table unchanged.
    again = news.upsert_news(spark, older, fresh_dir)
    assert_same_rows(again, expected)
    keys = again.groupBy("news_id").count().filter("count > 1").count()
    assert keys == 0


def test_append_holdings_appends_once(spark, wh, fresh_dir):
    sql = portfolio.APPEND_HOLDINGS_SQL_TEMPLATE.format(as_of="2025-01-01 00:00:00")
    expected = duckdb_result(data_dir("odd"), sql)
    coins = news.market_coins(wh)
    args = (spark, fresh_dir, wh.portfolio, wh.portfolio_inserts, coins, "2025-01-01 00:00:00")
    assert_same_rows(portfolio.append_holdings_to_table(*args), expected)
    assert_same_rows(portfolio.append_holdings_to_table(*args), expected)


def test_coin_pages_refresh_counts_match_jobs(spark, fresh_dir):
    wh = Warehouse(spark, data_dir("sf0.001"))
    start = prices.calendar_start(wh)
    counts = {r["output"]: r["rows"] for r in coin_pages_refresh(wh, fresh_dir, start).collect()}
    assert counts["coin_metrics"] == prices.coin_metrics(wh).count()
    assert counts["coin_sparkline"] == prices.coin_sparkline(wh).count()
    assert counts["candles_all_granularities"] == prices.candles_all_granularities(wh, start).count()
    assert counts["coin_news"] == news.coin_news(wh).count()


def test_export_copies_every_row(spark, fresh_dir):
    wh = Warehouse(spark, data_dir("odd"))
    report = export_warehouse(wh, fresh_dir).collect()
    assert all(r["rows_read"] == r["rows_written"] for r in report)
    copy = exported_warehouse(spark, fresh_dir)
    for name in ("fact_coin_metrics", "fact_market_global", "dim_dates"):
        src = wh.table(name)
        dst = copy.table(name).select(*src.columns)
        assert src.exceptAll(dst).count() == 0 and dst.exceptAll(src).count() == 0


def test_export_of_day_clustered_sources(spark, fresh_dir):
    from tickerlake.sources.export import export_tables

    wh = Warehouse(spark, data_dir("sf0.001"))
    # Sources grouped by day, as day-range reads deliver them.
    sources = {
        "fact_price_history": wh.price_history.repartitionByRange(4, "date_id"),
        "dim_currencies": wh.currencies,
    }
    report = {r.table_name: r for r in export_tables(spark, sources, fresh_dir, clustered=True).collect()}
    assert report["fact_price_history"].rows_read == wh.price_history.count()
    assert all(r.rows_read == r.rows_written for r in report.values())
