"""The most correlated coins, against correlations of all pairs."""

import numpy as np
import pandas as pd
import pytest

from table_checks import data_dir
from tickerlake.operators.correlation import most_correlated
from tickerlake.plans.correlations import correlated_coins
from tickerlake.sources.schemas import TABLE_SCHEMAS
from tickerlake.sources.warehouse import Warehouse


def check(got, values, n, min_common):
    """``got`` lists the best ``n`` of each column of ``values`` (positions by series)."""
    expected = values.corr(min_periods=min_common)
    known = values.notna().astype(int)
    assert not got.duplicated(["key", "peer"]).any() and (got.key != got.peer).all()
    sides = {(r.key, r.peer): (r.correlation, r.common) for r in got.itertuples()}
    assert all(sides.get((b, a), value) == value for (a, b), value in sides.items())
    for key in values.columns:
        mine = got[got.key == key]
        others = expected[key].drop(key).dropna().sort_values(ascending=False)
        assert len(mine) == min(n, len(others)), key
        np.testing.assert_allclose(sorted(mine.correlation, reverse=True), others[:n], atol=1e-9)
        np.testing.assert_allclose(mine.correlation, expected.loc[key, mine.peer], atol=1e-9)
        assert list(mine.common) == [int(known[key] @ known[peer]) for peer in mine.peer]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_equals_all_pairs(spark, scale):
    bars = pd.read_parquet(f"{data_dir(scale)}/fact_price_history.parquet")
    closes = bars[bars.close > 0].groupby(["date_id", "coin_id"]).close.max().unstack()
    closes = closes.reindex(range(closes.index.min(), closes.index.max() + 1))
    returns = closes / closes.shift(1) - 1
    got = correlated_coins(Warehouse(spark, data_dir(scale))).toPandas()
    assert list(got.columns) == ["coin_id", "peer_id", "correlation", "common_days"] and len(got)
    check(got.set_axis(["key", "peer", "correlation", "common"], axis=1), returns, 10, 20)


def test_blocks_grow_instead_of_their_number(spark):
    rng = np.random.default_rng(6)
    values = pd.DataFrame(rng.normal(size=(40, 60)), columns=[f"s{i:02}" for i in range(60)])
    values = values.mask(rng.random(values.shape) < 0.2)
    table = spark.createDataFrame(values.rename_axis("day").reset_index().melt("day", var_name="name").dropna())
    for most_blocks in (1, 2, 5):
        got = most_correlated(table, "name", "day", "value", 4, 12, 3, most_blocks).toPandas()
        check(got.set_axis(["key", "peer", "correlation", "common"], axis=1), values, 4, 12)


@pytest.mark.parametrize("series_per_block", [3, 7, 100])
def test_any_number_of_blocks_gives_the_same(spark, series_per_block):
    rng = np.random.default_rng(5)
    shared = rng.normal(size=60)
    values = pd.DataFrame({f"s{i:02}": shared * (i % 4) + rng.normal(size=60) for i in range(20)})
    values = values.mask(rng.random(values.shape) < 0.3)
    values["copy"], values["large"] = values["s03"], values["s05"] * 1e12
    values["steady"] = 5 + values["s07"] * 1e-6
    values["outlier"] = values["s06"].where(values.index != 9, 1e9)
    values["short"] = values["s01"].where(values.index < 8)
    rows = values.rename_axis("day").reset_index().melt("day", var_name="name").dropna()
    # Series that never move, at zero and elsewhere, have no correlation.
    still = pd.DataFrame({"day": np.tile(np.arange(60), 2), "name": ["zero"] * 60 + ["third"] * 60, "value": [0.0] * 60 + [1 / 3] * 60})
    table = spark.createDataFrame(pd.concat([rows, still]))
    got = most_correlated(table, "name", "day", "value", 4, 12, series_per_block).toPandas()
    check(got.set_axis(["key", "peer", "correlation", "common"], axis=1), values, 4, 12)


def test_no_bars_no_peers(spark, sf001):
    empty = spark.createDataFrame([], TABLE_SCHEMAS["fact_price_history"])
    assert correlated_coins(Warehouse(spark, sf001).with_tables(fact_price_history=empty)).count() == 0
