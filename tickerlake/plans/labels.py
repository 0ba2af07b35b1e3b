"""Coin display labels: name and symbol from the currency mapping.

A coin may map to several currencies (an old alias) or to none; the label uses
its lowest ``currency_id`` and that currency's row. Name falls back to the coin
id, symbol to the id's first three characters upper-cased. Text is returned as
stored (case and blanks kept).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.expressions import coin_name, coin_symbol
from tickerlake.sources.warehouse import Warehouse

# DuckDB form of the labels, shared by the reference SQL of the ranking jobs.
COIN_LABELS_SQL = """
SELECT mp.coin_id, mp.currency_id, c.description, c.currency_code
FROM (SELECT coin_id, min(currency_id) AS currency_id
      FROM dim_coin_mapping GROUP BY coin_id) mp
LEFT JOIN dim_currencies c ON c.currency_id = mp.currency_id
"""


def coin_labels(wh: Warehouse) -> DataFrame:
    """``coin_id, currency_id, description, currency_code``: one row per mapped coin."""
    chosen = wh.coin_mapping.groupBy("coin_id").agg(
        F.min("currency_id").alias("currency_id")
    )
    currencies = wh.currencies.select("currency_id", "currency_code", "description")
    return chosen.join(currencies, "currency_id", "left").select(
        "coin_id", "currency_id", "description", "currency_code"
    )


def attach_labels(df: DataFrame, wh: Warehouse) -> DataFrame:
    """Add ``name`` and ``symbol`` to rows keyed by ``coin_id``.

    Callers pass already-cut results (top-k, one row per coin), so the join
    moves few rows; adaptive execution broadcasts the label side when its
    measured size is small and shuffles both sides otherwise.
    """
    labels = coin_labels(wh).select("coin_id", "description", "currency_code")
    joined = df.join(labels, "coin_id", "left")
    return joined.withColumn(
        "name", coin_name(F.col("coin_id"), F.col("description"))
    ).withColumn(
        "symbol", coin_symbol(F.col("coin_id"), F.col("currency_code"))
    ).drop("description", "currency_code")
