"""Chart indicators against a plain loop over each coin's closes."""

import math
import random

import pytest

from table_checks import data_dir, duckdb_result
from tickerlake.operators import recurrence
from tickerlake.plans.indicators import technical_indicators
from tickerlake.sources.warehouse import Warehouse


def looped(closes):
    """(ema_12, ema_26, macd, macd_signal, rsi_14) for each close in turn."""
    rows, rises, falls, gain, loss = [], [], [], None, None
    for i, close in enumerate(closes):
        if i == 0:
            fast = slow = close
            signal = 0.0
        else:
            fast += (close - fast) * 2 / 13
            slow += (close - slow) * 2 / 27
            signal += (fast - slow - signal) * 2 / 10
            rise, fall = max(close - closes[i - 1], 0), max(closes[i - 1] - close, 0)
            rises.append(rise)
            falls.append(fall)
            if i == 14:
                gain, loss = sum(rises) / 14, sum(falls) / 14
            elif i > 14:
                gain, loss = (13 * gain + rise) / 14, (13 * loss + fall) / 14
        rows.append((fast, slow, fast - slow, signal, 100 * gain / (gain + loss) if gain or loss else None))
    return rows


CLOSES = """
SELECT coin_id, full_date AS date, max(close) AS close FROM fact_price_history JOIN dim_dates USING (date_id)
WHERE close > 0 GROUP BY ALL ORDER BY coin_id, date
"""


@pytest.mark.parametrize("stretch", [5, 256])
@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_equals_a_plain_loop(spark, monkeypatch, scale, stretch):
    monkeypatch.setattr(recurrence, "STRETCH", stretch)
    expected = {}
    for coin_id, rows in duckdb_result(data_dir(scale), CLOSES).groupby("coin_id"):
        for date, close, values in zip(rows.date, rows.close, looped(rows.close.tolist())):
            expected[coin_id, str(date)[:10]] = (close, *values)
    got = technical_indicators(Warehouse(spark, data_dir(scale))).collect()
    assert len(got) == len(expected) > 100
    for row in got:
        close, *values = expected[row.coin_id, str(row.date)]
        assert row.close == close
        for found, value in zip(row[3:], values):
            assert (found is None) == (value is None), row
            assert value is None or math.isclose(found, value, rel_tol=1e-9, abs_tol=1e-9 * close), (row, values)


def test_fading_sums_of_a_long_series(spark):
    rng = random.Random(1)
    inputs = [rng.choice([None, rng.uniform(-5, 5)]) for _ in range(3000)]
    rows = spark.createDataFrame([("a", i, x) for i, x in enumerate(inputs)], "key string, i int, x double")
    sums = {"quick": ("x", 0.2), "slow": ("x", 0.999)}
    got = recurrence.fading_sums(rows, "key", "i", sums).orderBy("i").collect()
    for name, (_, keep) in sums.items():
        value = 0.0
        for row, x in zip(got, inputs):
            value = keep * value + (x or 0.0)
            assert math.isclose(row[name], value, rel_tol=1e-9, abs_tol=1e-9)
