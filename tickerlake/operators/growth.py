"""Daily market totals and growth against the n-th latest observed day.

Totals are built in two aggregation steps. Detail rows (about 35 currencies
per snapshot) are first reduced to one row per snapshot, so the join to the
snapshot header moves one row per snapshot instead of one per currency; the
day-level sum then runs over those. Partial aggregation before each shuffle
keeps the exchanged data proportional to snapshots, not detail rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.expressions import pct_change, round_half_up


def usd_only(currency_id: Column) -> Column:
    """Rows in US dollars: the lower-cased id equals 'usd' exactly (' usd' does not)."""
    return F.lower(currency_id) == F.lit("usd")


def snapshot_usd_totals(detail: DataFrame, value_col: str, out_col: str) -> DataFrame:
    """One row per ``market_id`` present in ``detail`` with its USD sum (NULL if none)."""
    return detail.groupBy("market_id").agg(
        F.sum(F.when(usd_only(F.col("currency_id")), F.col(value_col))).alias(out_col)
    )


def dated_snapshots(market_global: DataFrame, dates: DataFrame) -> DataFrame:
    """Snapshot headers joined to the calendar: ``market_id, full_date``.

    The calendar holds one row per day (a few thousand rows for decades), so it
    is broadcast and the join runs map-side.
    """
    return market_global.select("market_id", "date_id").join(
        F.broadcast(dates.select("date_id", "full_date")), "date_id"
    ).select("market_id", "full_date")


def daily_usd_totals(
    detail: DataFrame,
    value_col: str,
    market_global: DataFrame,
    dates: DataFrame,
    out_col: str = "total",
) -> DataFrame:
    """Per observed day: the USD sum of ``value_col`` over the day's joined detail rows.

    A day whose joined rows hold no USD row keeps its place with a NULL total.
    """
    per_snapshot = snapshot_usd_totals(detail, value_col, out_col)
    return (
        per_snapshot.join(dated_snapshots(market_global, dates), "market_id")
        .groupBy("full_date")
        .agg(F.sum(out_col).alias(out_col))
    )


def period_growths(
    totals: DataFrame, periods: dict[str, int], value_col: str = "total"
) -> DataFrame:
    """One row: for each ``out_col: nth``, % change of the newest day's total against the nth's.

    Days are observed days, newest first (day 1 is the latest), so gaps in the
    calendar are skipped. A figure is NULL when fewer than ``nth`` days exist,
    when either total is NULL, or when the base is 0; it is rounded to 2
    decimals, halves away from zero. Only the newest ``max(nth)`` days are
    kept (a top-k), and one global aggregate folds them into a short array,
    so several figures cost one pass and the result always has one row.
    """
    if not periods or min(periods.values()) < 2:
        raise ValueError("every period needs nth >= 2")
    depth = max(periods.values())
    newest = totals.orderBy(F.col("full_date").desc()).limit(depth)
    days = newest.agg(
        F.sort_array(F.collect_list(F.struct("full_date", value_col)), asc=False).alias("_days")
    )
    latest = F.try_element_at(F.col("_days"), F.lit(1))[value_col]
    figures = []
    for out_col, nth in periods.items():
        base = F.try_element_at(F.col("_days"), F.lit(nth))[value_col]
        change = round_half_up(pct_change(latest, base), 2)
        figures.append(
            F.when(F.size("_days") >= F.lit(nth), change).cast("double").alias(out_col)
        )
    return days.select(*figures)


def period_growth(
    totals: DataFrame, nth: int, out_col: str, value_col: str = "total"
) -> DataFrame:
    """One row: % change of the newest day's total against the ``nth`` newest day's."""
    return period_growths(totals, {out_col: nth}, value_col)
