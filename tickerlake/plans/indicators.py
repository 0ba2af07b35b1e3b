"""Chart indicators of every coin and day: exponential averages, MACD and RSI."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.recurrence import fading_sums
from tickerlake.plans.prices import dated_bars
from tickerlake.sources.warehouse import Warehouse

FAST, SLOW, SIGNAL = 12, 26, 9
RSI_DAYS = 14


def _share(days: int) -> float:
    """What the newest value weighs in an average over ``days`` days."""
    return 2 / (days + 1)


def _averaged(value: Column, days: int) -> Column:
    """The input of an average that starts at the series' first value."""
    return F.when(F.col("position") == 0, value).otherwise(value * _share(days))


def technical_indicators(wh: Warehouse, coin_id: str | None = None) -> DataFrame:
    """Exponential averages of the close, MACD with its signal line, and RSI, for every coin and day.

    Only days with a positive close count, and missing days are not filled. RSI is
    null on a coin's first 14 such days, and where the close has not moved since
    the first one.
    """
    closes = dated_bars(wh, coin_id=coin_id).filter(F.col("close") > 0)
    closes = closes.groupBy("coin_id", F.col("full_date").alias("date")).agg(F.max("close").alias("close"))
    # A coin has at most one row for each calendar day, which one task can number.
    by_day = Window.partitionBy("coin_id").orderBy("date")
    change = F.col("close") - F.lag("close").over(by_day)
    series = closes.select("*", (F.row_number().over(by_day) - 1).alias("position"), change.alias("change"))

    def smoothed(move: Column) -> Column:
        """The mean of the first 14 moves, then a fourteenth of each later one."""
        first = F.avg(move).over(by_day.rowsBetween(1 - RSI_DAYS, 0))
        return F.when(F.col("position") == RSI_DAYS, first).when(F.col("position") > RSI_DAYS, move / RSI_DAYS)

    series = series.select(
        "coin_id", "date", "close", "position",
        _averaged(F.col("close"), FAST).alias("fast"), _averaged(F.col("close"), SLOW).alias("slow"),
        smoothed(F.greatest("change", F.lit(0.0))).alias("rise"), smoothed(F.greatest(-F.col("change"), F.lit(0.0))).alias("fall"),
    )
    kept = 1 - 1 / RSI_DAYS
    averages = {"ema_12": ("fast", 1 - _share(FAST)), "ema_26": ("slow", 1 - _share(SLOW)), "gain": ("rise", kept), "loss": ("fall", kept)}
    averaged = fading_sums(series, "coin_id", "position", averages).withColumn("macd", F.col("ema_12") - F.col("ema_26"))
    averaged = averaged.withColumn("signal", _averaged(F.col("macd"), SIGNAL))
    found = fading_sums(averaged, "coin_id", "position", {"macd_signal": ("signal", 1 - _share(SIGNAL))})
    strength = F.when(F.col("position") >= RSI_DAYS, F.try_divide(100 * F.col("gain"), F.col("gain") + F.col("loss")))
    return found.select("coin_id", "date", "close", "ema_12", "ema_26", "macd", "macd_signal", strength.alias("rsi_14"))
