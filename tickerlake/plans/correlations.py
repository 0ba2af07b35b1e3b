"""Coins whose prices move together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.correlation import most_correlated
from tickerlake.sources.warehouse import Warehouse


def correlated_coins(wh: Warehouse, n: int = 10, min_days: int = 20) -> DataFrame:
    """For each coin the ``n`` coins whose daily returns correlate most with its own.

    A day has a return if it and the day before have a positive, finite close; of
    several closes on a day the highest counts. Two coins are compared over the
    days on which both have a return, at least ``min_days``. Coins that no other
    can be compared with are absent.
    """
    closes = wh.price_history.filter((F.col("close") > 0) & (F.col("close") < float("inf")))
    closes = closes.groupBy("coin_id", "date_id").agg(F.max("close").alias("close"))
    # A coin has at most one row for each calendar day here.
    by_day = Window.partitionBy("coin_id").orderBy("date_id")
    follows = F.lag("date_id").over(by_day) == F.col("date_id") - 1
    change = F.when(follows, F.col("close") / F.lag("close").over(by_day) - 1)
    returns = closes.select("coin_id", "date_id", change.alias("change")).filter(F.col("change") < float("inf"))
    found = most_correlated(returns, "coin_id", "date_id", "change", n, min_days)
    return found.select("coin_id", F.col("peer").alias("peer_id"), "correlation", F.col("common").alias("common_days"))
