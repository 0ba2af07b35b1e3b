"""Every job as a ``(spark, warehouse_dir)`` callable with its default parameters.

``warehouse_dir`` holds one Parquet file or folder per table. Jobs that take a
start date run from the first day of history (the calendar's first day), so
they cover every bar; jobs that write place their outputs under the shared
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.plans import correlations, indicators, market, news, percentiles, portfolio, prices, quality, rankings, refresh, stories
from tickerlake.session import output_path
from tickerlake.sources import export, storage
from tickerlake.sources.warehouse import Warehouse
from tickerlake.streaming import alerts, incremental

# Timestamp given to appended holdings that arrive without one.
DEFAULT_AS_OF = "2025-01-01 00:00:00"

# Start date meaning "from the first day of history": no bar is cut, and no
# calendar lookup or filter is needed.
FULL_HISTORY = None


def _wh(spark: SparkSession, warehouse_dir: str) -> Warehouse:
    return Warehouse(spark, warehouse_dir)


def _out(spark: SparkSession, warehouse_dir: str, *parts: str) -> str:
    """Output folder for one source warehouse, under the shared folder."""
    return output_path(spark, storage.source_tag(spark, warehouse_dir), *parts)


# Rankings and gainers
def top_coins(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return refresh.publish_top_coins(
        _wh(spark, warehouse_dir), _out(spark, warehouse_dir, "published")
    )


def gainers_1d(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return rankings.gainers_1d(_wh(spark, warehouse_dir))


def gainers_7d(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return rankings.gainers_7d(_wh(spark, warehouse_dir))


def gainers_30d(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return rankings.gainers_30d(_wh(spark, warehouse_dir))


def gainers(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return rankings.gainers(_wh(spark, warehouse_dir))


def gainers_all_periods(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return rankings.gainers_all_periods(_wh(spark, warehouse_dir))


def top_coins_with_sparklines(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return rankings.top_coins_with_sparklines(_wh(spark, warehouse_dir))


def coin_market_share(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return rankings.coin_market_share(_wh(spark, warehouse_dir))


def market_breadth(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return rankings.market_breadth(_wh(spark, warehouse_dir))


def coin_volatility(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return prices.coin_volatility(_wh(spark, warehouse_dir))


def coin_directory(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return rankings.coin_directory(_wh(spark, warehouse_dir))


# Market-wide figures
def market_change_reported(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return market.market_change_reported(_wh(spark, warehouse_dir))


def volume_growth(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return market.volume_growth(_wh(spark, warehouse_dir))


def cap_growth_1d(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return market.cap_growth_1d(_wh(spark, warehouse_dir))


def cap_growth_7d(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return market.cap_growth_7d(_wh(spark, warehouse_dir))


def cap_growth_30d(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return market.cap_growth_30d(_wh(spark, warehouse_dir))


def market_summary(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return market.market_summary(_wh(spark, warehouse_dir))


def market_daily_totals(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return market.market_daily_totals(_wh(spark, warehouse_dir))


# News
def market_sentiment(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return news.market_sentiment(_wh(spark, warehouse_dir))


def sentiment_history(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return news.sentiment_history(_wh(spark, warehouse_dir))


def latest_news(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return news.latest_news(_wh(spark, warehouse_dir))


def coin_news(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return news.coin_news(_wh(spark, warehouse_dir))


def news_coin_mentions(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return news.news_coin_mentions(_wh(spark, warehouse_dir))


def news_price_reaction(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return news.news_price_reaction(_wh(spark, warehouse_dir))


def news_stories(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return stories.news_stories(_wh(spark, warehouse_dir))


def news_item_violations(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return news.quarantine_news(
        _wh(spark, warehouse_dir),
        _out(spark, warehouse_dir, "quarantine", "news"),
        _out(spark, warehouse_dir, "tables", "served_news"),
    )


# Prices and coin pages
def coin_metrics(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return prices.coin_metrics(_wh(spark, warehouse_dir))


def candles_daily(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    wh = _wh(spark, warehouse_dir)
    return prices.candles_daily(wh, FULL_HISTORY)


def candles_weekly(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    wh = _wh(spark, warehouse_dir)
    return prices.candles_weekly(wh, FULL_HISTORY)


def candles_monthly(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    wh = _wh(spark, warehouse_dir)
    return prices.candles_monthly(wh, FULL_HISTORY)


def price_history(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    wh = _wh(spark, warehouse_dir)
    return prices.price_history(wh, FULL_HISTORY)


def candles_all_granularities(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return refresh.publish_candles(
        _wh(spark, warehouse_dir), _out(spark, warehouse_dir, "candles"), FULL_HISTORY
    )


def candles_by_granularity(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return refresh.candles_by_granularity(
        _wh(spark, warehouse_dir), _out(spark, warehouse_dir, "candle_parts"), FULL_HISTORY
    )


def sparklines(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return prices.sparklines(_wh(spark, warehouse_dir))


def coin_sparkline(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return prices.coin_sparkline(_wh(spark, warehouse_dir))


def chart_series(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    wh = _wh(spark, warehouse_dir)
    return prices.chart_series(wh, FULL_HISTORY)


def coin_detail(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return prices.coin_detail(_wh(spark, warehouse_dir))


def technical_indicators(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return indicators.technical_indicators(_wh(spark, warehouse_dir))


def correlated_coins(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return correlations.correlated_coins(_wh(spark, warehouse_dir))


def price_percentiles(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Summarise all snapshots by day and answer for the whole history from the stored summaries."""
    table = _out(spark, warehouse_dir, "price_summaries")
    return percentiles.price_percentiles(percentiles.store_price_summaries(_wh(spark, warehouse_dir), table))


def price_history_gaps(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return prices.price_history_gaps(_wh(spark, warehouse_dir))


def coin_period_performance(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return prices.coin_period_performance(_wh(spark, warehouse_dir))


def price_history_backfill(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return prices.write_completed_history(
        _wh(spark, warehouse_dir), _out(spark, warehouse_dir, "tables", "completed_history")
    )


# Checks and merges
def broken_references(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return quality.broken_references(_wh(spark, warehouse_dir))


def warehouse_schema_check(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return quality.warehouse_schema_check(_wh(spark, warehouse_dir))


def date_key_check(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return quality.date_key_check(_wh(spark, warehouse_dir))


def snapshot_dedup(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return quality.snapshot_dedup(_wh(spark, warehouse_dir))


def price_bar_dedup(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return quality.price_bar_dedup(_wh(spark, warehouse_dir))


def news_dedup(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return news.news_dedup(_wh(spark, warehouse_dir))


def coin_mapping_conflicts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return quality.coin_mapping_conflicts(_wh(spark, warehouse_dir))


# Holdings
def append_holdings(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return portfolio.append_holdings(_wh(spark, warehouse_dir), DEFAULT_AS_OF)


def holding_rejects(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return portfolio.holding_rejects(_wh(spark, warehouse_dir))


def portfolio_value_history(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return portfolio.portfolio_value_history(_wh(spark, warehouse_dir))


def portfolio_summary(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return portfolio.portfolio_summary(_wh(spark, warehouse_dir))


def portfolio_holdings(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return portfolio.portfolio_holdings(_wh(spark, warehouse_dir))


# Jobs that write
def dashboard_refresh(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return refresh.dashboard_refresh(
        _wh(spark, warehouse_dir), _out(spark, warehouse_dir, "dashboard")
    )


def coin_pages_refresh(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    wh = _wh(spark, warehouse_dir)
    return refresh.coin_pages_refresh(
        wh, _out(spark, warehouse_dir, "coin_pages"), FULL_HISTORY
    )


def export_warehouse_parquet(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return export.export_warehouse(
        _wh(spark, warehouse_dir), _out(spark, warehouse_dir, "export")
    )


def snapshot_dedup_merge(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return quality.merge_snapshots(
        spark,
        _wh(spark, warehouse_dir).coin_metrics,
        _out(spark, warehouse_dir, "tables", "coin_snapshots"),
        _out(spark, warehouse_dir, "quarantine", "coin_snapshots"),
    )


def price_bar_dedup_merge(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return quality.merge_bars(
        spark,
        _wh(spark, warehouse_dir).price_history,
        _out(spark, warehouse_dir, "tables", "price_bars"),
    )


def news_dedup_upsert(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return news.upsert_news(
        spark, _wh(spark, warehouse_dir).news, _out(spark, warehouse_dir, "tables", "news")
    )


def append_holdings_table(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    wh = _wh(spark, warehouse_dir)
    return portfolio.append_holdings_to_table(
        spark,
        _out(spark, warehouse_dir, "tables", "portfolio"),
        wh.portfolio,
        wh.portfolio_inserts,
        news.market_coins(wh),
        DEFAULT_AS_OF,
    )


# Streams: each keeps its table and checkpoint under the shared folder.
def _stream_dirs(spark: SparkSession, warehouse_dir: str, name: str) -> tuple[str, str]:
    return (
        _out(spark, warehouse_dir, "streams", name, "table"),
        _out(spark, warehouse_dir, "streams", name, "checkpoint"),
    )


def stream_latest_snapshot(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    wh = _wh(spark, warehouse_dir)
    table, checkpoint = _stream_dirs(spark, warehouse_dir, "latest_snapshot")
    return incremental.latest_snapshot_stream(
        spark, wh.path("fact_coin_metrics"), table, checkpoint
    )


def stream_snapshot_candles(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    wh = _wh(spark, warehouse_dir)
    table, checkpoint = _stream_dirs(spark, warehouse_dir, "snapshot_candles")
    return incremental.snapshot_candles_stream(
        spark, wh.path("fact_coin_metrics"), table, checkpoint
    )


def stream_price_alerts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    wh = _wh(spark, warehouse_dir)
    table, checkpoint = _stream_dirs(spark, warehouse_dir, "price_alerts")
    return alerts.price_alerts_stream(spark, wh.path("fact_coin_metrics"), table, checkpoint)


def stream_news_upsert(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    wh = _wh(spark, warehouse_dir)
    table, checkpoint = _stream_dirs(spark, warehouse_dir, "news_upsert")
    return incremental.news_upsert_stream(spark, wh.path("fact_news"), table, checkpoint)


def stream_news_sentiment_daily(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    wh = _wh(spark, warehouse_dir)
    table, checkpoint = _stream_dirs(spark, warehouse_dir, "news_sentiment_daily")
    return incremental.news_sentiment_daily_stream(
        spark, wh.path("fact_news"), table, checkpoint
    )


def stream_news_mentions(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    wh = _wh(spark, warehouse_dir)
    table, checkpoint = _stream_dirs(spark, warehouse_dir, "news_mentions")
    return incremental.news_mentions_stream(
        spark, wh.path("fact_news"), news.market_coins(wh), table, checkpoint
    )


def stream_market_daily_totals(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    wh = _wh(spark, warehouse_dir)
    table, checkpoint = _stream_dirs(spark, warehouse_dir, "market_daily_totals")
    return incremental.market_daily_totals_stream(
        spark,
        wh.path("fact_market_cap"),
        wh.path("fact_market_volume"),
        wh.market_global,
        wh.dates,
        table,
        checkpoint,
    )
