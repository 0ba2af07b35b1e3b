"""Data-quality jobs and the jobs without reference SQL, against brute-force computations."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pandas as pd
import pytest
from pyspark.sql import functions as F

from table_checks import data_dir, duckdb_result
from tickerlake.plans import portfolio, prices, quality
from tickerlake.session import output_path
from tickerlake.sources.schemas import TABLE_SCHEMAS
from tickerlake.sources.warehouse import Warehouse


def test_schema_check_passes_on_declared_tables(spark):
    folder = data_dir("sf0.01")
    rows = {r.table_name: r for r in quality.warehouse_schema_check(Warehouse(spark, folder)).collect()}
    assert len(rows) == 11
    for name, row in rows.items():
        assert row.ok, name
        expected = duckdb_result(folder, f"SELECT count(*) AS n FROM {name}")["n"][0]
        assert row.row_count == expected


def test_schema_check_reports_differences(spark):
    folder = output_path(spark, "schema-test", uuid.uuid4().hex)
    source = Warehouse(spark, data_dir("sf0.001"))
    for name in quality.SCHEMA_CHECK_TABLES:
        df = source.table(name)
        if name == "dim_dates":
            df = df.withColumn("date_id", F.col("date_id").cast("int")).drop("year").withColumn(
                "Extra", F.lit(1)
            )
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    wh = Warehouse(spark, folder)
    rows = {r.table_name: r for r in quality.warehouse_schema_check(wh).collect()}
    bad = rows["dim_dates"]
    assert (bad.missing_columns, bad.extra_columns, bad.mistyped_columns, bad.ok) == (
        ["year"], ["Extra"], ["date_id"], False,
    )
    assert all(r.ok for n, r in rows.items() if n != "dim_dates")
    with pytest.raises(quality.WarehouseSchemaError):
        quality.require_declared_schemas(wh)


def test_date_key_check_finds_gaps_and_repeats(spark):
    rows = [
        (19723, dt.date(2024, 1, 1), 2024, 1, 1),
        (19724, dt.date(2024, 1, 2), 2024, 1, 2),
        (19724, dt.date(2024, 1, 3), 2024, 1, 3),
        (19727, dt.date(2024, 1, 6), 2024, 1, 6),
    ]
    wh = Warehouse(spark, tables={"dim_dates": spark.createDataFrame(rows, TABLE_SCHEMAS["dim_dates"])})
    got = quality.date_key_check(wh).collect()[0]
    # 2024-01-03 and 2024-01-06 carry wrong keys; 01-04 and 01-05 are missing.
    assert tuple(got) == (4, dt.date(2024, 1, 1), dt.date(2024, 1, 6), 2, 2, 1)


def test_coin_mapping_conflicts(spark):
    mapping = [("a", "x"), ("a", "x.old"), ("b", "y"), ("b", "y"), ("c", "zz"), ("d", "x")]
    currencies = [("x", "X", "Ex"), ("y", "Y", "Why"), ("x.old", None, None)]
    wh = Warehouse(spark, tables={
        "dim_coin_mapping": spark.createDataFrame(mapping, TABLE_SCHEMAS["dim_coin_mapping"]),
        "dim_currencies": spark.createDataFrame(currencies, TABLE_SCHEMAS["dim_currencies"]),
    })
    got = [tuple(r) for r in quality.coin_mapping_conflicts(wh).collect()]
    assert got == [
        ("a", ["x", "x.old"], [], 0, "x"),
        ("b", ["y"], [], 1, "y"),
        ("c", ["zz"], ["zz"], 0, "zz"),
    ]


def test_price_history_gaps_brute_force(spark):
    wh = Warehouse(spark, data_dir("odd"))
    bars = wh.price_history.select("coin_id", "date_id").toPandas()
    expected = set()
    for coin, group in bars.groupby("coin_id"):
        days = set(group["date_id"])
        lo, hi = min(days), max(days)
        d = lo
        while d <= hi:
            if d not in days:
                start = d
                while d not in days:
                    d += 1
                expected.add((coin, start, d - 1, d - start))
            d += 1
    got = {tuple(r) for r in prices.price_history_gaps(wh).collect()}
    assert got == expected and expected


def test_portfolio_summary_brute_force(spark):
    wh = Warehouse(spark, data_dir("odd"))
    holdings = wh.portfolio.toPandas()
    # A coin's price is that of its newest snapshot with a timestamp and a positive price.
    metrics = wh.coin_metrics.filter("price_usd > 0 and api_timestamp is not null").toPandas()
    newest = metrics.sort_values("api_timestamp", ascending=False).drop_duplicates("coin_id")
    price = dict(zip(newest["coin_id"], newest["price_usd"]))
    got = {r.user_id: r for r in portfolio.portfolio_summary(wh).collect()}
    assert set(got) == set(holdings["user_id"].dropna().astype(int)) | (
        {None} if holdings["user_id"].isna().any() else set()
    )
    for user, group in holdings.groupby("user_id"):
        p = group["coin_id"].map(price)
        priced = p.notna() & group["quantity"].notna()
        value = (group["quantity"] * p)[priced].sum()
        row = got[int(user)]
        assert row.holdings == len(group)
        assert row.priced_holdings == int(priced.sum())
        if priced.any():
            assert row.market_value == pytest.approx(value, rel=1e-9)


def test_all_coins_equals_single_coin(spark):
    wh = Warehouse(spark, data_dir("sf0.01"))
    coin = wh.coin_metrics.groupBy("coin_id").count().orderBy(F.desc("count")).first()[0]
    pairs = [
        (prices.coin_metrics(wh), prices.coin_metrics(wh, coin)),
        (prices.coin_sparkline(wh), prices.coin_sparkline(wh, coin)),
        (prices.candles_weekly(wh, "2024-06-12"), prices.candles_weekly(wh, "2024-06-12", coin)),
    ]
    for everyone, single in pairs:
        left = everyone.filter(F.col("coin_id") == coin).toPandas()
        right = single.toPandas()
        pd.testing.assert_frame_equal(left.reset_index(drop=True), right.reset_index(drop=True))


def test_resampling_preserves_volume(spark):
    wh = Warehouse(spark, data_dir("sf0.01"))
    total = wh.price_history.join(wh.dates, "date_id").agg(F.sum("volume")).first()[0]
    for build in (prices.candles_weekly, prices.candles_monthly):
        assert build(wh, None).agg(F.sum("volume")).first()[0] == pytest.approx(total, rel=1e-9)


def test_all_coins_news_equals_single_coin_search(spark):
    from tickerlake.plans import news

    wh = Warehouse(spark, data_dir("odd"))
    everyone = news.coin_news(wh).toPandas()
    coins = [r[0] for r in wh.coin_metrics.groupBy("coin_id").count().orderBy(
        F.desc("count"), "coin_id").limit(3).collect()]
    coins += [r[0] for r in wh.coin_metrics.select("coin_id").distinct().orderBy("coin_id").limit(2).collect()]
    for coin in coins:
        single = news.coin_news(wh, coin).toPandas().reset_index(drop=True)
        subset = everyone[everyone["coin_id"] == coin].reset_index(drop=True)
        pd.testing.assert_frame_equal(subset, single)


def test_market_summary_equals_each_figure_job(spark):
    from tickerlake.plans import market, news

    wh = Warehouse(spark, data_dir("odd"))
    summary = market.market_summary(wh).first().asDict()
    singles = [
        market.market_change_reported(wh), market.volume_growth(wh), market.cap_growth_1d(wh),
        market.cap_growth_7d(wh), market.cap_growth_30d(wh), news.market_sentiment(wh),
    ]
    for df in singles:
        for name, value in df.first().asDict().items():
            assert summary[name] == value, name
    assert summary["market_sentiment_label"] is not None


def test_latest_sentiment_day_equals_market_sentiment(spark):
    from tickerlake.plans import news

    for scale in ("odd", "sf0.01"):
        wh = Warehouse(spark, data_dir(scale))
        latest = news.sentiment_history(wh).orderBy(F.desc("date")).first()
        market = news.market_sentiment(wh).first()
        assert (latest.average_sentiment_score, latest.market_sentiment_label) == tuple(market)
