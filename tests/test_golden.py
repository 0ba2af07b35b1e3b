"""Hand-computed cases on tiny tables built in the test, pinning the subtle semantics."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tickerlake.functions.expressions import round_half_up
from tickerlake.plans import market, news, portfolio, prices
from tickerlake.sources.schemas import TABLE_SCHEMAS
from tickerlake.sources.warehouse import Warehouse

EPOCH = dt.date(1970, 1, 1)


def day_of(key: int) -> dt.date:
    return EPOCH + dt.timedelta(days=key)


def key_of(day: dt.date) -> int:
    return (day - EPOCH).days


def table(spark, name, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS[name])


def calendar(spark, first: dt.date, last: dt.date):
    rows, d = [], first
    while d <= last:
        rows.append((key_of(d), d, d.year, d.month, d.isoweekday()))
        d += dt.timedelta(days=1)
    return table(spark, "dim_dates", rows)


def metrics_row(coin, key, hour, price, cap, change24=None, change7=None, volume=None,
                csupply=None, tsupply=None, msupply=None, minute=0):
    stamp = None if hour is None else dt.datetime.combine(day_of(key), dt.time(hour, minute))
    return (coin, key, stamp, price, change24, change7, cap, volume, csupply, tsupply, msupply)


@pytest.fixture(scope="module")
def ranking_wh(spark):
    rows = [
        metrics_row("alpha", 100, 9, 10.0, 500.0, change24=4.0),
        metrics_row("alpha", 100, 12, 11.0, 400.0, change24=None),
        metrics_row("beta", 100, 10, 2.0, 900.0, change24=-1.0),
        metrics_row("gamma", 100, 10, 3.0, 0.0, change24=9.0),
        metrics_row("delta", 99, 10, 1.0, 9999.0, change24=50.0),
        metrics_row("alpha", 70, 10, 8.0, 300.0, change24=0.0),
        metrics_row("beta", 70, 10, 0.0, 100.0, change24=0.0),
    ]
    return Warehouse(spark, tables={
        "fact_coin_metrics": table(spark, "fact_coin_metrics", rows),
        "dim_coin_mapping": table(spark, "dim_coin_mapping", [("alpha", "alx")]),
        "dim_currencies": table(spark, "dim_currencies", [("alx", "ALX", "Alpha Coin")]),
    })


def market_wh(spark, cap_rows, global_rows=None, first=dt.date(2024, 1, 1)):
    days = sorted({d for d, *_ in cap_rows}) or [first]
    headers = global_rows
    if headers is None:
        headers = [(i, key_of(d), dt.datetime.combine(d, dt.time(0)), None, None, 0.0)
                   for i, d in enumerate(days)]
    by_day = {key_of(d): i for i, d in enumerate(days)}
    caps = [(by_day[key_of(d)], cur, v) for d, cur, v in cap_rows]
    return Warehouse(spark, tables={
        "fact_market_cap": table(spark, "fact_market_cap", caps),
        "fact_market_volume": table(spark, "fact_market_volume", caps),
        "fact_market_global": table(spark, "fact_market_global", headers),
        "dim_dates": calendar(spark, first, dt.date(2024, 2, 29)),
    })


def test_cap_growth_uses_observed_days(spark):
    wh = market_wh(spark, [
        (dt.date(2024, 1, 1), "usd", 100.0),
        (dt.date(2024, 1, 8), "USD", 60.0),
        (dt.date(2024, 1, 8), "usd", 65.0),
        (dt.date(2024, 1, 8), "eur", 999.0),
        (dt.date(2024, 1, 8), " usd", 5000.0),
    ])
    assert market.cap_growth_1d(wh).collect()[0][0] == 25.0
    assert market.volume_growth(wh).collect()[0][0] == 25.0
    assert market.cap_growth_7d(wh).collect()[0][0] is None
    totals = {r.full_date: r for r in market.market_daily_totals(wh).collect()}
    assert totals[dt.date(2024, 1, 8)].total_cap_usd == 125.0
    assert totals[dt.date(2024, 1, 8)].day_rank == 1


def test_growth_single_row_on_zero_base_or_no_data(spark):
    zero = market_wh(spark, [(dt.date(2024, 1, 1), "usd", 0.0), (dt.date(2024, 1, 2), "usd", 5.0)])
    assert market.cap_growth_1d(zero).collect() == [(None,)]
    empty = market_wh(spark, [], global_rows=[])
    assert market.cap_growth_1d(empty).collect() == [(None,)]
    assert market.market_change_reported(empty).collect() == [(None,)]


def test_day_without_usd_keeps_its_place(spark):
    wh = market_wh(spark, [
        (dt.date(2024, 1, 1), "usd", 100.0),
        (dt.date(2024, 1, 2), "usd", 110.0),
        (dt.date(2024, 1, 3), "eur", 1.0),
    ])
    assert market.cap_growth_1d(wh).collect() == [(None,)]


def test_market_change_reported_scales_and_rounds(spark):
    headers = [(1, key_of(dt.date(2024, 1, 2)), dt.datetime(2024, 1, 2), None, None, 0.0123),
               (2, key_of(dt.date(2024, 1, 1)), dt.datetime(2024, 1, 1), None, None, 0.5),
               (3, None, dt.datetime(2024, 1, 3), None, None, 0.9)]
    wh = market_wh(spark, [], global_rows=headers)
    assert market.market_change_reported(wh).collect() == [(1.23,)]


@pytest.mark.parametrize("value, expected", [
    (1.005, 1.01), (-0.125, -0.13), (-0.001, 0.0), (2.675, 2.68), (0.005, 0.01), (None, None),
])
def test_round_half_up_is_exact_decimal(spark, value, expected):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(round_half_up(F.col("x"), 2)).collect()[0][0] == expected


@pytest.fixture(scope="module")
def bars_wh(spark):
    bars = [
        ("c", key_of(dt.date(2024, 1, 5)), 1.0, 5.0, 1.0, 2.0, 10.0),
        ("c", key_of(dt.date(2024, 1, 6)), None, 6.0, 2.0, 3.0, 20.0),
        ("c", key_of(dt.date(2024, 1, 7)), 3.0, 4.0, 0.5, 4.0, None),
        ("c", key_of(dt.date(2024, 1, 8)), 4.0, 9.0, 3.0, None, 5.0),
        ("solo", key_of(dt.date(2024, 1, 8)), 1.0, float("nan"), 1.0, 1.0, 1.0),
    ]
    return Warehouse(spark, tables={
        "fact_price_history": table(spark, "fact_price_history", bars),
        "dim_dates": calendar(spark, dt.date(2023, 12, 1), dt.date(2024, 2, 29)),
    })


def test_candles_keep_or_zero_nulls(bars_wh):
    start = "2024-01-06"
    daily = prices.candles_daily(bars_wh, start, "c").collect()
    assert [tuple(r)[2:] for r in daily] == [
        (0.0, 6.0, 2.0, 3.0, 20.0), (3.0, 4.0, 0.5, 4.0, 0.0), (4.0, 9.0, 3.0, 0.0, 5.0),
    ]
    weekly = prices.candles_weekly(bars_wh, start, "c").collect()
    assert [tuple(r)[1:] for r in weekly] == [
        (dt.date(2024, 1, 1), None, 6.0, 0.5, 4.0, 20.0),
        (dt.date(2024, 1, 8), 4.0, 9.0, 3.0, None, 5.0),
    ]
    monthly = prices.candles_monthly(bars_wh, start, "c").collect()
    assert [tuple(r)[1:] for r in monthly] == [(dt.date(2024, 1, 1), None, 9.0, 0.5, None, 25.0)]


def test_price_history_codes_pick_granularity(bars_wh):
    def rows(code):
        return prices.price_history(bars_wh, "2024-01-06", code, "c").count()

    assert [rows(c) for c in ("1D", "1W", "1M")] == [3, 3, 3]
    assert [rows(c) for c in ("3M", "1Y")] == [2, 2]
    assert [rows(c) for c in ("ALL", "1y", "", None)] == [1, 1, 1, 1]


def test_sparklines_keep_null_closes(bars_wh):
    got = {r.coin_id: r.sparkline_prices for r in prices.sparklines(bars_wh).collect()}
    assert got["c"] == [2.0, 3.0, 4.0, None]
    assert got["solo"] == [1.0]


def test_chart_series_zero_fills_and_drops_short_series(bars_wh):
    got = prices.chart_series(bars_wh, "2024-01-01").collect()
    assert {r.coin_id for r in got} == {"c"}
    assert got[1].Open == 0.0 and got[2].Volume == 0.0


def test_coin_sparkline_takes_the_coins_own_latest_bars(bars_wh):
    got = prices.coin_sparkline(bars_wh, "c", n=2).collect()
    assert [(r.date, r.price) for r in got] == [(dt.date(2024, 1, 7), 4.0), (dt.date(2024, 1, 8), None)]


def test_coin_metrics_changes_against_previous_row(spark):
    rows = [
        metrics_row("c", 10, 8, 1.0, 200.0, volume=0.0, tsupply=100.0),
        metrics_row("c", 11, 8, 2.0, 250.0, volume=50.0, tsupply=150.0, msupply=None),
        metrics_row("z", 11, 8, 2.0, 0.0, volume=50.0, tsupply=150.0, msupply=0.0),
    ]
    wh = Warehouse(spark, tables={
        "fact_coin_metrics": table(spark, "fact_coin_metrics", rows),
        "dim_dates": calendar(spark, day_of(0), day_of(20)),
    })
    got = {r.coin_id: r for r in prices.coin_metrics(wh).collect()}
    c = got["c"]
    assert (c.market_cap_change_pct_24h, c.volume_change_pct_24h, c.fdv, c.vol_per_mkt_cap_24h) == (
        25.0, None, 300.0, 0.2,
    )
    z = got["z"]
    assert (z.market_cap_change_pct_24h, z.fdv, z.vol_per_mkt_cap_24h) == (None, 0.0, None)
    assert prices.coin_metrics(wh, "nope").count() == 0


def news_row(news_id, title, published, sentiment=None, keywords=None, ingested=None):
    ingested = ingested or dt.datetime(2024, 6, 1)
    return (news_id, title, published, f"https://example.org/{news_id}", "src", sentiment,
            0.0, keywords, ingested)


def news_wh(spark, rows, coins=("eth",)):
    metrics = [metrics_row(c, 1, 1, 1.0, 1.0) for c in coins]
    return Warehouse(spark, tables={
        "fact_news": table(spark, "fact_news", rows),
        "fact_coin_metrics": table(spark, "fact_coin_metrics", metrics),
    })


def test_sentiment_counts_labels_case_insensitively(spark):
    day = dt.datetime(2024, 6, 2, 10)
    rows = [news_row(i, "t", day, s) for i, s in enumerate(["positive", "POSITIVE", "Negative", None])]
    rows.append(news_row(9, "undated", None, "negative"))
    rows.append(news_row(10, "older", dt.datetime(2024, 6, 1), "negative"))
    assert news.market_sentiment(news_wh(spark, rows)).collect() == [(0.25, "Positive")]


def test_sentiment_threshold_is_inclusive_and_empty_is_neutral(spark):
    day = dt.datetime(2024, 6, 2, 10)
    rows = [news_row(0, "t", day, "positive")] + [
        news_row(i, "t", day, "neutral") for i in range(1, 20)
    ]
    assert news.market_sentiment(news_wh(spark, rows)).collect() == [(0.05, "Positive")]
    assert news.market_sentiment(news_wh(spark, [])).collect() == [(None, "Neutral")]


def test_news_search_is_a_plain_like_pattern(spark):
    # Made-up articles for the test.
    rows = [
        news_row(1, "A new METHOD", dt.datetime(2024, 6, 1), keywords=None),
        news_row(2, None, dt.datetime(2024, 6, 2), keywords="x|a-b|y"),
        news_row(3, "nothing here", dt.datetime(2024, 6, 3), keywords="zzz"),
        news_row(4, "undated eth", None),
        news_row(5, "line one\n\U0001F680 Eth\u00e9", dt.datetime(2024, 6, 4), keywords="\U0001F680"),
    ]
    wh = news_wh(spark, rows, coins=("eth", "a_b", "zz%z"))
    mentions = {(r.coin_id, r.news_id, r.in_title, r.in_keywords)
                for r in news.news_coin_mentions(wh).collect()}
    assert mentions == {
        ("eth", 1, True, False), ("eth", 4, True, False), ("eth", 5, True, False),
        ("a_b", 2, False, True), ("zz%z", 3, False, True),
    }
    eth = news.coin_news(wh, "eth").collect()
    assert [r.news_id for r in eth] == [4, 5, 1]
    all_coins = [(r.coin_id, r.news_id) for r in news.coin_news(wh).collect()]
    assert all_coins == [("a_b", 2), ("eth", 4), ("eth", 5), ("eth", 1), ("zz%z", 3)]


def test_latest_news_puts_undated_first(spark):
    rows = [news_row(i, "t", dt.datetime(2024, 6, 1, i)) for i in range(1, 5)]
    rows.append(news_row(99, "undated", None))
    got = [r.news_id for r in news.latest_news(news_wh(spark, rows), n=3).collect()]
    assert got == [99, 4, 3]


def test_append_holdings_skips_existing_and_unknown(spark):
    existing = [(1, 1, "alpha", 1.0, 10.0, dt.datetime(2024, 1, 1))]
    batch = [
        (1, 1, "alpha", 5.0, 10.0, None),
        (2, 1, "alpha", 2.0, 11.0, None),
        (3, 2, "ALPHA", 2.0, 11.0, None),
        (4, 2, "alpha ", 2.0, 11.0, None),
    ]
    wh = Warehouse(spark, tables={
        "portfolio": table(spark, "portfolio", existing),
        "portfolio_inserts": table(spark, "portfolio_inserts", batch),
        "fact_coin_metrics": table(spark, "fact_coin_metrics", [metrics_row("alpha", 1, 1, 1.0, 1.0)]),
    })
    as_of = "2025-01-01 00:00:00"
    got = sorted(tuple(r) for r in portfolio.append_holdings(wh, as_of).collect())
    assert got == [
        (1, 1, "alpha", 1.0, 10.0, dt.datetime(2024, 1, 1)),
        (2, 1, "alpha", 2.0, 11.0, dt.datetime(2025, 1, 1)),
    ]
    rejects = sorted(tuple(r) for r in portfolio.holding_rejects(wh).collect())
    assert rejects == [
        (1, 1, "alpha", "existing_id"), (3, 2, "ALPHA", "unknown_coin"),
        (4, 2, "alpha ", "unknown_coin"),
    ]


def test_chart_frame_coerces_text_and_fills_missing_columns(spark):
    # Deliberately broken values and dates, made up for the test.
    records = spark.createDataFrame(
        [
            ("a", "2024-01-01", "abc", "2", "1", "1.5"),
            ("a", "2024-01-02", "1", "NaN", "1", None),
            ("b", "not a date", "1", "1", "1", "1"),
            ("b", "2024-01-02", "1", "1", "1", "1"),
            ("c", "2024-01-02", "1", "1", "1", "1"),
        ],
        "coin_id string, date string, open string, high string, low string, close string",
    )
    got = [tuple(r) for r in prices.chart_frame(records).collect()]
    assert got == [
        ("a", dt.date(2024, 1, 1), 0.0, 2.0, 1.0, 1.5, 0.0),
        ("a", dt.date(2024, 1, 2), 1.0, 0.0, 1.0, 0.0, 0.0),
    ]


def test_records_become_typed_frames(spark):
    from tickerlake.sources.memory import frame_from_records, single_row

    # Made-up holdings for the test.
    records = [{"id": 1, "coin_id": "alpha", "quantity": 2.0}, {"id": 2, "user_id": 7}]
    df = frame_from_records(spark, records, TABLE_SCHEMAS["portfolio"])
    assert [tuple(r) for r in df.orderBy("id").collect()] == [
        (1, None, "alpha", 2.0, None, None), (2, 7, None, None, None, None),
    ]
    assert single_row(df.filter("id = 2")).user_id == 7
    assert single_row(df.filter("id = 3")) is None


@pytest.fixture(scope="module")
def coin_page_wh(spark, ranking_wh):
    bars = [("alpha", key, 1.0, 1.0, 1.0, close, 1.0) for key, close in ((90, 5.0), (95, 6.0), (99, None), (100, 8.0))]
    return ranking_wh.with_tables(
        fact_price_history=table(spark, "fact_price_history", bars),
        dim_dates=calendar(spark, day_of(60), day_of(110)),
    )


def test_coin_detail_joins_metrics_and_closes(coin_page_wh):
    rows = {r.coin_id: r for r in prices.coin_detail(coin_page_wh).collect()}
    assert set(rows) == {"alpha", "beta", "gamma", "delta"}
    assert rows["alpha"].sparkline == [5.0, 6.0, None, 8.0] and rows["beta"].sparkline == []
    # The newest snapshot has a cap of 400, the one before 500.
    assert rows["alpha"].market_cap_usd == 400.0 and rows["alpha"].market_cap_change_pct_24h == -20.0


def test_unservable_news_names_what_is_missing(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [(1, "t", at, "u"), (2, None, at, None), (3, "t", None, "u")]
    deliveries = [(i, t, p, u, None, None, None, None, at) for i, t, p, u in rows]
    wh = Warehouse(spark, tables={"fact_news": table(spark, "fact_news", deliveries)})
    found = {r.news_id: r.missing for r in news.news_item_violations(wh).collect()}
    assert found == {2: "title,url", 3: "published_on"}


def test_period_performance(coin_page_wh):
    (row,) = prices.coin_period_performance(coin_page_wh, end_date=day_of(99)).collect()
    assert (row.first_close, row.last_close, row.return_pct, row.max_drawdown_pct) == (5.0, 6.0, pytest.approx(20.0), 0.0)


def test_worst_fall_is_from_an_earlier_peak(spark, coin_page_wh):
    closes = [10.0, 4.0, 12.0, 9.0, 0.0, 15.0]
    bars = [("a", 70 + i, 1.0, 1.0, 1.0, close, 1.0) for i, close in enumerate(closes)] * 2
    wh = coin_page_wh.with_tables(fact_price_history=table(spark, "fact_price_history", bars))
    (row,) = prices.coin_period_performance(wh).collect()
    assert (row.max_drawdown_pct, row.high_close, row.low_close, row.return_pct) == (60.0, 15.0, 4.0, 50.0)


def test_history_is_completed_from_snapshots(coin_page_wh):
    rows = {(r.coin_id, r.date_id): r for r in prices.completed_history(coin_page_wh).collect()}
    assert set(rows) == {("alpha", k) for k in (70, 90, 95, 99, 100)} | {("beta", 100), ("gamma", 100), ("delta", 99)}
    assert rows["alpha", 99].close is None and rows["alpha", 99].source == "bar"
    assert (rows["alpha", 70].open, rows["alpha", 70].source) == (8.0, "snapshot")


def test_broken_references(spark, coin_page_wh):
    from tickerlake.plans import quality

    wh = coin_page_wh.with_tables(
        fact_market_global=table(spark, "fact_market_global", [(1, None, None, None, None, None)]),
        fact_market_cap=table(spark, "fact_market_cap", [(1, "usd", 1.0), (2, "usd", 1.0), (2, "eur", 1.0)]),
        fact_market_volume=table(spark, "fact_market_volume", []),
        portfolio=table(spark, "portfolio", [(1, 1, "ALPHA", 1.0, 1.0, None)]),
    )
    assert [tuple(r) for r in quality.broken_references(wh).collect()] == [
        ("fact_coin_metrics.coin_id", "beta", 2),
        ("fact_coin_metrics.coin_id", "delta", 1),
        ("fact_coin_metrics.coin_id", "gamma", 1),
        ("fact_market_cap.market_id", "2", 2),
        ("fact_market_global.date_id", None, 1),
        ("portfolio.coin_id", "ALPHA", 1),
    ]
