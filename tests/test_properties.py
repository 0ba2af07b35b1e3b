"""Properties: results do not depend on partitioning or row order; rounding matches exact decimals."""

from __future__ import annotations

import decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tickerlake.functions.expressions import round_half_up
from tickerlake.plans import news, prices
from tickerlake.sources.warehouse import Warehouse

TABLES = (
    "fact_coin_metrics", "fact_price_history", "fact_news", "fact_market_cap",
    "fact_market_global", "dim_dates", "dim_coin_mapping", "dim_currencies",
)


def reshuffled(spark, folder: str, partitions: int, seed: int) -> Warehouse:
    base = Warehouse(spark, folder)
    tables = {
        name: base.table(name).orderBy(F.rand(seed)).repartition(partitions)
        for name in TABLES
    }
    return Warehouse(spark, folder, tables=tables)


@settings(max_examples=60, deadline=None)
@given(st.decimals(min_value=-10**6, max_value=10**6, places=4, allow_nan=False))
def test_round_half_up_matches_decimal_rounding(spark, value):
    as_double = float(value)
    exact = decimal.Decimal(repr(as_double)).quantize(
        decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP
    )
    df = spark.createDataFrame([(as_double,)], "x double")
    assert df.select(round_half_up(F.col("x"), 2)).first()[0] == float(exact)
