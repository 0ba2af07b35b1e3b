"""Plan shape: no Python UDFs or nested-loop joins, limits before shuffles, pushed filters."""

from __future__ import annotations

import contextlib
import io

import pytest

from table_checks import data_dir
from tickerlake import jobs
from tickerlake.plans import prices

BATCH_JOBS = [
    "top_coins", "gainers_1d", "gainers_7d", "gainers_30d", "gainers_all_periods",
    "top_coins_with_sparklines", "coin_directory", "market_change_reported", "volume_growth",
    "cap_growth_1d", "cap_growth_7d", "cap_growth_30d", "market_summary",
    "market_daily_totals", "market_sentiment", "sentiment_history", "latest_news",
    "coin_news", "news_coin_mentions", "news_item_violations", "coin_metrics",
    "candles_daily", "candles_weekly", "candles_monthly", "candles_all_granularities",
    "sparklines", "coin_sparkline", "chart_series", "coin_detail", "price_history_gaps",
    "date_key_check", "coin_mapping_conflicts", "append_holdings", "holding_rejects",
    "portfolio_summary", "snapshot_dedup", "price_bar_dedup", "news_dedup",
    "coin_market_share", "market_breadth", "coin_volatility",
]

FORBIDDEN = (
    "CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
    "PythonUDF", "FlatMapGroupsInPandas",
)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_udf_or_nested_loop(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.01")))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_market_totals_reduce_detail_before_the_join(spark):
    text = plan_text(jobs.cap_growth_7d(spark, data_dir("sf0.01")))
    tree = text.split("\n\n")[0]
    # The per-snapshot aggregate sits below the join with the snapshot headers.
    join_line = next(i for i, line in enumerate(tree.splitlines()) if "Join" in line)
    assert any("HashAggregate" in line for line in tree.splitlines()[join_line + 1:])
