"""Price alerts from a stream, against a plain walk over each coin's prices."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from table_checks import data_dir
from tickerlake.sources.warehouse import Warehouse
from tickerlake.streaming.alerts import price_alerts_stream


def walked(rows, threshold):
    """All alerts of a pandas table of snapshots."""
    rows = rows[rows.api_timestamp.notna() & (rows.price_usd > 0)]
    alerts = []
    for coin, prices in rows.groupby(["coin_id", "api_timestamp"]).price_usd.max().groupby(level=0):
        base = prices.iloc[0]
        for (_, at), price in prices.items():
            change = (price - base) / base * 100
            if abs(change) >= threshold:
                alerts.append((coin, at.to_pydatetime(), base, price, change))
                base = price
    return sorted(alerts)


def found(alerts):
    return sorted(tuple(row) for row in alerts.collect())


@pytest.mark.parametrize("threshold", [10.0, 1.5])
def test_late_prices_correct_alerts_and_restarts_repeat_none(spark, tmp_path, threshold):
    rows = Warehouse(spark, data_dir("odd")).coin_metrics
    feed, table, progress = (str(tmp_path / name) for name in ("feed", "table", "progress"))
    # Three arrivals in no order of time.
    arrival = F.pmod(F.xxhash64("coin_id", "api_timestamp"), F.lit(3))
    for i in range(3):
        rows.filter(arrival == i).coalesce(1).write.mode("append").parquet(feed)
        got = found(price_alerts_stream(spark, feed, table, progress, threshold))
        expected = walked(rows.filter(arrival <= i).toPandas(), threshold)
        assert expected and got == expected
    assert found(price_alerts_stream(spark, feed, table, progress, threshold)) == expected


def test_a_late_price_withdraws_alerts(spark, tmp_path):
    feed, table, progress = (str(tmp_path / name) for name in ("feed", "table", "progress"))
    schema = Warehouse(spark, data_dir("odd")).coin_metrics.schema

    def arrive(*prices):
        held = pd.DataFrame(prices, columns=["api_timestamp", "price_usd"]).assign(api_timestamp=lambda p: pd.to_datetime(p.api_timestamp))
        rows = spark.createDataFrame(held).withColumns({"coin_id": F.lit("a"), "date_id": F.lit(1)})
        columns = [(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]
        rows.select(columns).write.mode("append").parquet(feed)
        return [(r.alerted_at.day, r.base_price, r.price) for r in price_alerts_stream(spark, feed, table, progress).orderBy("alerted_at").collect()]

    assert arrive(("2024-01-02", 100.0), ("2024-01-04", 111.0), ("2024-01-06", 99.0)) == [(4, 100, 111), (6, 111, 99)]
    # An earlier first price is the new base of what follows.
    assert arrive(("2024-01-01", 105.0)) == []
    assert arrive(("2024-01-05", 120.0), ("2024-01-06", 98.0), ("2024-01-07", -5.0)) == [(5, 105, 120), (6, 120, 99)]
