"""OHLCV resampling of daily bars into calendar buckets.

One hash aggregation per (key, bucket): ``min_by`` / ``max_by`` on the bar date
give the bucket's first open and last close (NULL kept as NULL), and
``max``/``min``/``sum`` the extremes and volume. Partial aggregation runs before
the shuffle, so each map task sends one row per bucket it saw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = ("week", "month")


def resample_ohlcv(
    bars: DataFrame,
    unit: str,
    keys: tuple[str, ...] = ("coin_id",),
    date_col: str = "full_date",
) -> DataFrame:
    """Resample daily bars to Monday-based weeks or calendar months.

    ``bars`` carries ``open, high, low, close, volume`` and a DATE column. The
    output ``date`` is the bucket's first day (Monday or the 1st), whatever
    day the first bar falls on.
    """
    if unit not in BUCKETS:
        raise ValueError(f"unit must be one of {BUCKETS}, got {unit!r}")
    day = F.col(date_col)
    # Bars repeated on one date are told apart by their own value (NULL lowest),
    # so the first open and last close do not depend on row order.
    return bars.groupBy(*keys, F.trunc(day, unit).alias("date")).agg(
        F.min_by("open", F.struct(day, F.col("open"))).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.struct(day, F.col("close"))).alias("close"),
        F.sum("volume").alias("volume"),
    )
