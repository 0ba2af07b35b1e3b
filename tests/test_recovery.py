"""Writes that stop half-way lose nothing, and late or missing input is counted right."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tickerlake.operators import merge
from tickerlake.plans import portfolio, prices, quality
from tickerlake.session import build_session, output_path
from tickerlake.sources import storage
from tickerlake.sources.schemas import TABLE_SCHEMAS
from tickerlake.sources.warehouse import Warehouse
from tickerlake.streaming import incremental

BARS = "coin_id string, date_id long, open double, high double, low double, close double, volume double"


@pytest.fixture()
def folder(spark):
    return output_path(spark, "recovery", uuid.uuid4().hex)


def bar(coin, day, close=1.0):
    return (coin, day, close, close, close, close, close)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_after_an_interrupted_first_write(spark, folder):
    # What a first write leaves that stopped before it committed anything.
    os.makedirs(os.path.join(folder.removeprefix("file:"), "_temporary", "0"))
    bars = spark.createDataFrame([bar("a", 19000), bar("b", 19100)], BARS)
    assert rows(quality.merge_bars(spark, bars, folder)) == rows(bars)


def test_merge_of_an_empty_first_batch(spark, folder):
    bars = spark.createDataFrame([bar("a", 19000)], BARS)
    assert quality.merge_bars(spark, bars.limit(0), folder).count() == 0
    assert rows(quality.merge_bars(spark, bars, folder)) == rows(bars)


def test_stop_while_partitions_are_replaced(spark, folder, monkeypatch):
    bars = spark.createDataFrame([bar("a", 19000), bar("a", 19200)], BARS)
    quality.merge_bars(spark, bars, folder)
    moved_in = merge._move_in

    def stop(spark, staging, table_dir, *rest):
        # A stop after the old partition is gone and before the new one is in place.
        for part in storage.subfolders(spark, table_dir):
            if "bar_month=2022-01" in part:
                path = part.removeprefix("file:")
                os.rename(path, f"{path}.gone".replace("bar_month=", "_"))
        raise KeyboardInterrupt

    monkeypatch.setattr(merge, "_move_in", stop)
    more = spark.createDataFrame([bar("b", 19001)], BARS)
    with pytest.raises(KeyboardInterrupt):
        quality.merge_bars(spark, more, folder)
    monkeypatch.setattr(merge, "_move_in", moved_in)
    # The next run, even on other rows, first completes the stopped one.
    other = spark.createDataFrame([bar("c", 19200)], BARS)
    expected = bars.unionByName(more).unionByName(other)
    assert rows(quality.merge_bars(spark, other, folder)) == rows(expected)
    # Completed once, the old staging folder does not undo later merges.
    newer = spark.createDataFrame([bar("b", 19001, 5.0)], BARS)
    quality.merge_bars(spark, newer, folder)
    assert rows(quality.merge_bars(spark, newer, folder)) == rows(bars.unionByName(newer).unionByName(other))


def test_holdings_after_an_interrupted_seed(spark, folder):
    schema = TABLE_SCHEMAS["portfolio"]
    held = spark.createDataFrame([(i, 1, "a", 1.0, 1.0, None) for i in range(4)], schema)
    batch = spark.createDataFrame([(9, 1, "a", 1.0, 1.0, None)], schema)
    coins = spark.createDataFrame([("a",)], "coin_id string")
    # Half of the first write arrived, without the mark of a finished one.
    held.filter("id < 2").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(folder)
    for _ in range(2):
        table = portfolio.append_holdings_to_table(spark, folder, held, batch, coins, "2025-01-01 00:00:00")
        assert sorted(r.id for r in table.collect()) == [0, 1, 2, 3, 9]


def test_mentions_stream_whose_first_batch_mentions_nothing(spark, folder):
    feed = f"{folder}/feed"
    news = lambda i, title: spark.createDataFrame(
        [(i, title, None, None, None, None, None, None, dt.datetime(2024, 1, 1))], TABLE_SCHEMAS["fact_news"]
    )
    coins = spark.createDataFrame([("auronix",)], "coin_id string")
    run = lambda: incremental.news_mentions_stream(spark, feed, coins, f"{folder}/table", f"{folder}/checkpoint")
    news(1, "nothing to see").write.parquet(feed)
    assert run().count() == 0
    news(2, "AURONIX up").write.mode("append").parquet(feed)
    assert rows(run()) == [("auronix", 2, True, False)]


def test_market_totals_count_details_whose_header_is_late(spark, folder):
    caps = spark.createDataFrame([(1, "usd", 10.0), (2, "USD", 5.0)], TABLE_SCHEMAS["fact_market_cap"])
    caps.write.parquet(f"{folder}/cap")
    spark.createDataFrame([(1, "usd", 1.0)], TABLE_SCHEMAS["fact_market_volume"]).write.parquet(f"{folder}/volume")
    dates = spark.createDataFrame([(19000, dt.date(2022, 1, 8))], "date_id long, full_date date")
    headers = spark.createDataFrame([(1, 19000), (2, 19000)], "market_id long, date_id long")

    def run(known):
        return incremental.market_daily_totals_stream(
            spark, f"{folder}/cap", f"{folder}/volume", known, dates, f"{folder}/table", f"{folder}/checkpoint"
        )

    assert rows(run(headers.limit(1))) == [(dt.date(2022, 1, 8), 10.0, 1.0, 1)]
    assert rows(run(headers)) == [(dt.date(2022, 1, 8), 15.0, 1.0, 2)]


def test_profit_compares_holdings_with_a_known_cost(spark):
    held = [(1, 7, "a", 2.0, 5.0, None), (2, 7, "a", 2.0, None, None), (3, 7, "unknown", 1.0, 1.0, None)]
    at = lambda hour: dt.datetime(2024, 1, 1, hour)
    snapshots = [("a", 19000, at(1), 9.0), ("a", 19000, at(2), 10.0), ("a", 19000, at(3), 0.0), ("a", 19001, None, 99.0)]
    wh = Warehouse(
        spark,
        tables={
            "portfolio": spark.createDataFrame(held, TABLE_SCHEMAS["portfolio"]),
            "fact_coin_metrics": spark.createDataFrame(snapshots, "coin_id string, date_id long, api_timestamp timestamp_ntz, price_usd double"),
            "dim_coin_mapping": spark.createDataFrame([("a", "x")], TABLE_SCHEMAS["dim_coin_mapping"]),
            "dim_currencies": spark.createDataFrame([("x", "AX", "Axcoin")], TABLE_SCHEMAS["dim_currencies"]),
        },
    )
    (user,) = portfolio.portfolio_summary(wh).collect()
    assert (user.market_value, user.cost_basis, user.profit, user.profit_pct) == (40.0, 10.0, 10.0, 100.0)
    assert (user.holdings, user.priced_holdings, user.unpriced_holdings, user.without_cost) == (3, 2, 1, 1)
    listed = {r.id: (r.name, r.symbol, r.price, r.market_value, r.profit) for r in portfolio.portfolio_holdings(wh).collect()}
    assert listed == {1: ("Axcoin", "AX", 10.0, 20.0, 10.0), 2: ("Axcoin", "AX", 10.0, 20.0, None), 3: ("unknown", "UNK", None, None, None)}


def test_volatility_ignores_repeated_bars_and_gaps(spark):
    closes = {19000: 100.0, 19001: 110.0, 19002: 99.0, 19005: 500.0, 19006: 550.0}
    bars = [bar("a", day, close) for day, close in closes.items()] + [bar("a", 19001, 110.0)]
    dates = spark.range(18990, 19010).select(F.col("id").alias("date_id"), F.date_from_unix_date(F.col("id").cast("int")).alias("full_date"))
    wh = Warehouse(spark, tables={"fact_price_history": spark.createDataFrame(bars, BARS), "dim_dates": dates})
    (coin,) = prices.coin_volatility(wh).collect()
    # Daily returns of 10, -10 and 10 percent.
    assert coin.returns == 3 and coin.volatility_pct == pytest.approx(11.547005)


def test_source_tags_do_not_depend_on_the_working_directory(spark, monkeypatch, tmp_path):
    here = storage.source_tag(spark, "file:///data/warehouse")
    monkeypatch.chdir(tmp_path)
    assert storage.source_tag(spark, "file:///data/warehouse") == here == storage.source_tag(spark, "/data/warehouse")


def test_a_given_partition_count_is_kept(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "123")
        assert build_session(master=None).conf.get("spark.sql.shuffle.partitions") == "123"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
