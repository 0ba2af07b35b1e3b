"""Market growth and gainers against plain Python over the stored rows."""

from __future__ import annotations

import pandas as pd
import pytest

from table_checks import data_dir
from tickerlake import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def table(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def daily_usd(folder, detail, value):
    """Total of each observed day, newest first; None without any USD value."""
    known = table(folder, "dim_dates").date_id
    days = table(folder, "fact_market_global").set_index("market_id").date_id
    totals = {}
    for row in table(folder, detail).itertuples():
        day = days.get(row.market_id)
        if day is None or pd.isna(day) or day not in known.values:
            continue
        totals.setdefault(day, [])
        amount = getattr(row, value)
        if row.currency_id.lower() == "usd" and not pd.isna(amount):
            totals[day].append(amount)
    return [sum(totals[day]) if totals[day] else None for day in sorted(totals, reverse=True)]


@pytest.mark.parametrize(
    "job, detail, value, back",
    [
        (jobs.volume_growth, "fact_market_volume", "volume", 1),
        (jobs.cap_growth_1d, "fact_market_cap", "value", 1),
        (jobs.cap_growth_7d, "fact_market_cap", "value", 7),
        (jobs.cap_growth_30d, "fact_market_cap", "value", 30),
    ],
)
def test_growth(spark, folder, job, detail, value, back):
    totals = daily_usd(folder, detail, value)
    (found,) = job(spark, folder).first()
    if len(totals) <= back or not totals[0] or not totals[back]:
        assert found is None
    else:
        assert found == pytest.approx((totals[0] / totals[back] - 1) * 100, abs=0.0051)


def test_summary_repeats_the_single_figures(spark, folder):
    summary = jobs.market_summary(spark, folder).first().asDict()
    for job in (jobs.market_change_reported, jobs.volume_growth, jobs.cap_growth_1d, jobs.cap_growth_7d,
                jobs.cap_growth_30d, jobs.market_sentiment):
        figures = job(spark, folder).first().asDict()
        assert {name: summary[name] for name in figures} == figures


@pytest.mark.parametrize(
    "job, column", [(jobs.gainers_1d, "percent_change_24h"), (jobs.gainers_7d, "percent_change_7d")]
)
def test_reported_gainers(spark, folder, job, column):
    snapshots = table(folder, "fact_coin_metrics")
    today = snapshots[(snapshots.date_id == snapshots.date_id.max()) & snapshots[column].notna()]
    newest = {}
    for coin, rows in today.groupby("coin_id"):
        undated = rows[rows.api_timestamp.isna()]
        rows = undated if len(undated) else rows[rows.api_timestamp == rows.api_timestamp.max()]
        newest[coin] = rows[column].max()
    expected = sorted(newest.items(), key=lambda item: (-item[1], item[0]))[:5]
    assert [(r.coin_id, r.percent_change) for r in job(spark, folder).collect()] == expected


def test_all_periods_hold_the_single_lists(spark, folder):
    every = jobs.gainers_all_periods(spark, folder).collect()
    for job, period in zip((jobs.gainers_1d, jobs.gainers_7d, jobs.gainers_30d), ("1D", "1W", "1M")):
        single = [(r.coin_id, r.percent_change, r.name, r.symbol) for r in job(spark, folder).collect()]
        assert [(r.coin_id, r.percent_change, r.name, r.symbol) for r in every if r.period == period] == single
