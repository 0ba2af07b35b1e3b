"""The newest reading within a time limit, and price moves after news."""

import datetime as dt
import random

import pytest

from table_checks import assert_same_rows, data_dir, duckdb_result
from tickerlake.operators.asof import newest_within
from tickerlake.plans import news
from tickerlake.sources.warehouse import Warehouse

START = dt.datetime(2024, 3, 30, 20)


def test_newest_within_equals_a_search_of_all_readings(spark):
    rng = random.Random(1)

    def times(count):
        # Whole hours, so that equal times and exact limits occur.
        return [None if rng.random() < 0.05 else START + dt.timedelta(hours=rng.randrange(300)) for _ in range(count)]

    readings = [(rng.choice("abc"), at, rng.choice([None, 1.0, 2.0, 3.0])) for at in times(120)]
    moments = [(i, rng.choice("abcd"), at) for i, at in enumerate(times(300))]
    for days in (1, 3):
        got = newest_within(
            spark.createDataFrame(moments, "id int, coin string, at timestamp_ntz"),
            spark.createDataFrame(readings, "coin string, at timestamp_ntz, price double"), "coin", "price", days,
        )
        expected = {}
        for i, coin, at in moments:
            fitting = [
                (t, price) for c, t, price in readings
                if at and t and price is not None and c == coin and at - dt.timedelta(days=days) < t <= at
            ]
            expected[i] = max(fitting)[1] if fitting else None
        assert {r.id: r.price for r in got.collect()} == expected
        assert got.count() == len(moments)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_price_reactions(spark, scale):
    expected = duckdb_result(data_dir(scale), news.NEWS_PRICE_REACTION_SQL)
    assert len(expected) > 100
    assert_same_rows(news.news_price_reaction(Warehouse(spark, data_dir(scale))), expected)
