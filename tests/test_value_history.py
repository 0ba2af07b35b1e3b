"""The value of present holdings on past days."""

import datetime as dt
import re

import pytest

from table_checks import assert_rows_close, data_dir, duckdb_result
from tickerlake.plans.portfolio import PORTFOLIO_VALUE_HISTORY_SQL, portfolio_value_history
from tickerlake.sources.schemas import TABLE_SCHEMAS
from tickerlake.sources.warehouse import Warehouse


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_equals_every_holding_valued_on_every_day(spark, scale):
    expected = duckdb_result(data_dir(scale), PORTFOLIO_VALUE_HISTORY_SQL)
    got = portfolio_value_history(Warehouse(spark, data_dir(scale))).toPandas()
    assert list(got.columns) == list(expected.columns)
    assert_rows_close(got, expected)


def test_a_narrower_span_or_one_user_changes_no_value(spark, sf001):
    wh = Warehouse(spark, sf001)
    start, end = dt.date(2024, 11, 5), dt.date(2024, 12, 9)
    whole = portfolio_value_history(wh).toPandas()
    part = whole[(whole.date >= start) & (whole.date <= end)]
    assert_rows_close(portfolio_value_history(wh, start_date=start, end_date=str(end)).toPandas(), part)
    one = portfolio_value_history(wh, user_id=1, start_date=start, end_date=end).toPandas()
    assert_rows_close(one, part[part.user_id == 1])


def test_no_bars_no_days(spark, sf001):
    empty = spark.createDataFrame([], TABLE_SCHEMAS["fact_price_history"])
    wh = Warehouse(spark, sf001).with_tables(fact_price_history=empty)
    assert portfolio_value_history(wh).count() == 0
    unpriced = portfolio_value_history(wh, start_date="2024-12-01", end_date="2024-12-02").collect()
    assert unpriced and all(r.market_value is None and r.unpriced > 0 for r in unpriced)


def test_values_are_added_up_only_after_dealing_them_out_by_user(spark, sf001):
    # A coin that most users hold would otherwise gather the sums of all of them in one task.
    plan = portfolio_value_history(Warehouse(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"hashpartitioning\(user_id#\d+, stretch#\d+L?, \d+\), (\w+)", plan)
    assert dealt and set(dealt) == {"REPARTITION_BY_COL"}
