"""Market-wide figures: reported change, volume and cap growth, daily totals.

Every single-value job returns exactly one row, NULL when there is nothing to
compute, because each is a global aggregate over its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.expressions import round_half_up
from tickerlake.operators.growth import (
    daily_usd_totals,
    dated_snapshots,
    period_growth,
    period_growths,
    snapshot_usd_totals,
)
from tickerlake.plans.news import market_sentiment
from tickerlake.sources.warehouse import Warehouse

# Stored changes are fractions (0.0123); reports are percentages.
PERCENT_SCALE = 100.0


def market_change_reported(wh: Warehouse, scale: float = PERCENT_SCALE) -> DataFrame:
    """The stored 24h market-cap change of the latest dated snapshot day, in percent.

    The snapshot used within that day is the one with the largest market_id.
    """
    dated = wh.market_global.select(
        "market_id", "date_id", "market_cap_change_percentage_24h_usd"
    ).join(F.broadcast(wh.dates.select("date_id", "full_date")), "date_id")
    picked = dated.agg(
        F.max_by(
            "market_cap_change_percentage_24h_usd", F.struct("full_date", "market_id")
        ).alias("_change")
    )
    return picked.select(
        round_half_up(F.col("_change") * F.lit(scale), 2)
        .cast("double")
        .alias("change_pct_market_1d")
    )


def volume_totals(wh: Warehouse) -> DataFrame:
    """Daily USD market volume per observed day (``full_date, total``)."""
    return daily_usd_totals(wh.market_volume, "volume", wh.market_global, wh.dates)


def cap_totals(wh: Warehouse) -> DataFrame:
    """Daily USD market cap per observed day (``full_date, total``)."""
    return daily_usd_totals(wh.market_cap, "value", wh.market_global, wh.dates)


def volume_growth(wh: Warehouse) -> DataFrame:
    """% change of USD volume between the two most recent observed days."""
    return period_growth(volume_totals(wh), 2, "volume_growth_pct")


def cap_growth_1d(wh: Warehouse) -> DataFrame:
    """% change of USD market cap between the two most recent observed days."""
    return period_growth(cap_totals(wh), 2, "change_pct_market_cap_calc")


def cap_growth_7d(wh: Warehouse) -> DataFrame:
    """% change of USD market cap against the eighth-latest observed day."""
    return period_growth(cap_totals(wh), 8, "change_pct_market_7d")


def cap_growth_30d(wh: Warehouse) -> DataFrame:
    """% change of USD market cap against the 31st-latest observed day."""
    return period_growth(cap_totals(wh), 31, "change_pct_market_30d")


def market_daily_totals(wh: Warehouse) -> DataFrame:
    """Daily USD cap and volume totals, snapshot count and recency rank per observed day.

    Cap and volume details are each reduced to one row per snapshot, then
    combined, so a single pass over the snapshot headers serves both.
    """
    cap = snapshot_usd_totals(wh.market_cap, "value", "total_cap_usd")
    volume = snapshot_usd_totals(wh.market_volume, "volume", "total_volume_usd")
    per_snapshot = (
        cap.withColumn("total_volume_usd", F.lit(None).cast("double"))
        .unionByName(volume.withColumn("total_cap_usd", F.lit(None).cast("double")))
        .groupBy("market_id")
        .agg(F.sum("total_cap_usd").alias("total_cap_usd"),
             F.sum("total_volume_usd").alias("total_volume_usd"))
    )
    snapshots = dated_snapshots(wh.market_global, wh.dates)
    observed = (
        per_snapshot.join(snapshots, "market_id")
        .groupBy("full_date")
        .agg(F.sum("total_cap_usd").alias("total_cap_usd"),
             F.sum("total_volume_usd").alias("total_volume_usd"))
    )
    counts = snapshots.groupBy("full_date").agg(
        F.countDistinct("market_id").alias("snapshots")
    )
    days = observed.join(counts, "full_date", "left")
    # One row per observed day: the numbering window runs over calendar days, a
    # bounded set (a few thousand rows for decades of data).
    rank = F.row_number().over(Window.orderBy(F.col("full_date").desc()))
    return days.select(
        "full_date",
        "total_cap_usd",
        "total_volume_usd",
        F.col("snapshots").cast("bigint").alias("snapshots"),
        rank.cast("int").alias("day_rank"),
    ).orderBy("day_rank")


# Reference SQL (DuckDB) for the jobs above.
MARKET_CHANGE_REPORTED_SQL = """
SELECT CAST(round(CAST(p.change * 100.0 AS DECIMAL(38, 10)), 2) AS DOUBLE)
  AS change_pct_market_1d
FROM (SELECT 1 AS one) o
LEFT JOIN (
  SELECT g.market_cap_change_percentage_24h_usd AS change
  FROM fact_market_global g JOIN dim_dates d ON d.date_id = g.date_id
  ORDER BY d.full_date DESC, g.market_id DESC LIMIT 1
) p ON true
"""

MARKET_DAILY_TOTALS_SQL = """
WITH cap AS (
  SELECT d.full_date, sum(x.value) FILTER (WHERE lower(x.currency_id) = 'usd') AS total_cap_usd
  FROM fact_market_cap x JOIN fact_market_global g ON g.market_id = x.market_id
  JOIN dim_dates d ON d.date_id = g.date_id GROUP BY d.full_date
), vol AS (
  SELECT d.full_date, sum(x.volume) FILTER (WHERE lower(x.currency_id) = 'usd') AS total_volume_usd
  FROM fact_market_volume x JOIN fact_market_global g ON g.market_id = x.market_id
  JOIN dim_dates d ON d.date_id = g.date_id GROUP BY d.full_date
), snaps AS (
  SELECT d.full_date, count(DISTINCT g.market_id) AS snapshots
  FROM fact_market_global g JOIN dim_dates d ON d.date_id = g.date_id GROUP BY d.full_date
), days AS (SELECT full_date FROM cap UNION SELECT full_date FROM vol)
SELECT days.full_date, cap.total_cap_usd, vol.total_volume_usd,
  CAST(snaps.snapshots AS BIGINT) AS snapshots,
  CAST(row_number() OVER (ORDER BY days.full_date DESC) AS INTEGER) AS day_rank
FROM days LEFT JOIN cap USING (full_date) LEFT JOIN vol USING (full_date)
LEFT JOIN snaps USING (full_date)
ORDER BY day_rank
"""


SUMMARY_COLUMNS = [
    ("change_pct_market_1d", "double"),
    ("volume_growth_pct", "double"),
    ("change_pct_market_cap_calc", "double"),
    ("change_pct_market_7d", "double"),
    ("change_pct_market_30d", "double"),
    ("average_sentiment_score", "double"),
    ("market_sentiment_label", "string"),
]


def cap_growth_figures(wh: Warehouse) -> DataFrame:
    """One row with the 1-, 7- and 30-day cap growth figures, from one pass over the totals."""
    return period_growths(
        cap_totals(wh),
        {
            "change_pct_market_cap_calc": 2,
            "change_pct_market_7d": 8,
            "change_pct_market_30d": 31,
        },
    )


def market_summary(wh: Warehouse) -> DataFrame:
    """One dashboard row with every market-wide figure.

    The three cap figures come from one pass over the daily cap totals. The
    single-row results are stacked (each filling its own columns) and folded
    by one global aggregate, so no join between them is needed.
    """
    cap_figures = cap_growth_figures(wh)
    parts = [
        market_change_reported(wh),
        volume_growth(wh),
        cap_figures,
        market_sentiment(wh),
    ]
    stacked = None
    for part in parts:
        padded = part.select(
            *[
                (F.col(name) if name in part.columns else F.lit(None)).cast(kind).alias(name)
                for name, kind in SUMMARY_COLUMNS
            ]
        )
        stacked = padded if stacked is None else stacked.unionByName(padded)
    return stacked.agg(*[F.max(name).alias(name) for name, _ in SUMMARY_COLUMNS])


MARKET_DAILY_TOTALS_WITHOUT_RANK_SQL = f"""
SELECT full_date, total_cap_usd, total_volume_usd, snapshots
FROM ({MARKET_DAILY_TOTALS_SQL}) t
"""
