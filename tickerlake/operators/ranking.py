"""Top rows per key and global top-k, planned so a hot key never lands whole in one task.

``top_per_key`` filters a ``row_number`` window by a small bound. Spark plans that
as a partial ``WindowGroupLimit`` before the shuffle and a final one after it,
so each map task forwards at most ``n`` rows per key: a coin holding a third of
all rows still ships only ``n`` rows per input partition. (Spark leaves the
partial limit out for ``n`` above ``spark.sql.optimizer.windowGroupLimitThreshold``.)

``top_k`` is ``orderBy(...).limit(k)``, planned as ``TakeOrderedAndProject``:
every partition keeps its own k best rows and one task merges them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame,
    keys: Sequence[str] | str,
    order: Sequence[Column],
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Keep the first ``n`` rows of each key under ``order``.

    ``order`` should be a total order over the columns the caller keeps, so the
    chosen rows do not depend on partitioning. With ``rank_col`` the 1-based
    position is kept as that column.
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    keys = [keys] if isinstance(keys, str) else list(keys)
    position = rank_col or "_position"
    window = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(position, F.row_number().over(window)).filter(
        F.col(position) <= n
    )
    return ranked if rank_col else ranked.drop(position)


def top_k(
    df: DataFrame,
    order: Sequence[Column],
    k: int,
    position_col: str | None = None,
) -> DataFrame:
    """The ``k`` first rows under ``order``, optionally numbered 1..k.

    The numbering window runs over at most ``k`` rows, after the limit.
    """
    top = df.orderBy(*order).limit(k)
    if position_col:
        top = top.withColumn(
            position_col, F.row_number().over(Window.orderBy(*order))
        )
    return top


def latest_key(df: DataFrame, column: str = "date_id") -> Column:
    """The table-wide maximum of ``column`` as a scalar subquery.

    In an equality filter its value reaches the Parquet scan as a pushed filter,
    and with day-partitioned storage as partition pruning.
    """
    return df.agg(F.max(column)).scalar()
