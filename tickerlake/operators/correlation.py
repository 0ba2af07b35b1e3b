"""The most correlated series of each series, without listing all pairs.

Series are dealt into blocks, and each pair of blocks is one task's work: a few
matrix products give the correlations of all its pairs at once, over the
positions that both series have. Only the best of each row leave the task.

Each series is sent once for every block, so the number of blocks is bounded: what
is sent grows with the series, not with their pairs. Large blocks are compared in tiles.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.ranking import top_per_key

# Series compared at once, two times as many: about 50 MB for ten years of daily values.
SERIES_PER_BLOCK = 250
# From here on blocks grow instead: 136 pairs of them, and a task holds an eighth of the known values.
MOST_BLOCKS = 16
# Below this share of the squares' sum, a variance taken from sums has lost too many digits.
MIN_VARIANCE = 1e-6


def _dense(positions: np.ndarray, rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Values of all series by position, scaled to at most 1, and where they are known."""
    values, known = np.zeros((2, len(rows), len(positions)))
    for i, (at, value) in enumerate(zip(rows["positions"], rows["series"])):
        places = np.searchsorted(positions, at)
        values[i, places] = value / (np.abs(value).max() or 1)
        known[i, places] = 1
    return values, known


def _pair_correlation(x: np.ndarray, y: np.ndarray) -> float:
    """The correlation of two short series; NaN where one is constant."""
    if np.ptp(x) == 0 or np.ptp(y) == 0:
        return np.nan
    x, y = x - x.mean(), y - y.mean()
    return (x @ y) / math.sqrt((x @ x) * (y @ y))


def correlations(left: pd.DataFrame, right: pd.DataFrame, min_common: int) -> tuple[np.ndarray, np.ndarray]:
    """Correlations and common positions of every left series with every right one; NaN where there is none."""
    positions = np.unique(np.concatenate([*left["positions"], *right["positions"]]))
    (x, in_x), (y, in_y) = _dense(positions, left), _dense(positions, right)
    common = in_x @ in_y.T
    sum_x, sum_y = x @ in_y.T, in_x @ y.T
    squares_x, squares_y = common * ((x * x) @ in_y.T), common * (in_x @ (y * y).T)
    spread_x, spread_y = squares_x - sum_x**2, squares_y - sum_y**2
    with np.errstate(invalid="ignore", divide="ignore"):
        found = (common * (x @ y.T) - sum_x * sum_y) / np.sqrt(spread_x * spread_y)
    found[(common < min_common) | (squares_x == 0) | (squares_y == 0)] = np.nan
    unsure = (spread_x <= MIN_VARIANCE * squares_x) | (spread_y <= MIN_VARIANCE * squares_y)
    unsure &= (common >= min_common) & (squares_x > 0) & (squares_y > 0)
    for i, j in np.argwhere(unsure):
        both = (in_x[i] * in_y[j]) > 0
        found[i, j] = _pair_correlation(x[i, both], y[j, both])
    return np.clip(found, -1, 1), common.astype(np.int64)


def most_correlated(
    rows: DataFrame, key: str, position: str, value: str, n: int, min_common: int,
    series_per_block: int = SERIES_PER_BLOCK, most_blocks: int = MOST_BLOCKS,
) -> DataFrame:
    """For each series the ``n`` others that correlate most with it, by Pearson's coefficient.

    ``rows`` has one finite ``value`` for each ``key`` and integer ``position``.
    Two series are compared over the positions that both have; pairs with fewer
    than ``min_common``, or where one does not vary there, have no correlation.
    Returns ``key``, ``peer``, ``correlation`` and ``common``; a pair has the same values from both sides.
    """
    blocks = min(most_blocks, max(1, math.ceil(rows.select(key).distinct().count() / series_per_block)))
    series = rows.groupBy(F.col(key).alias("key")).agg(F.collect_list(F.struct(position, value)).alias("held"))
    series = series.filter(F.size("held") >= min_common).select(
        "key",
        F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int").alias("block"),
        F.col("held")[position].alias("positions"),
        F.col("held")[value].cast("array<double>").alias("series"),
    )
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = series.withColumn("other", other).select(
        F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "key", "block", "positions", "series"
    )

    def best(left: pd.DataFrame, right: pd.DataFrame, found: np.ndarray, common: np.ndarray) -> pd.DataFrame:
        score = np.where(np.isnan(found), -np.inf, found)
        chosen = np.argsort(-score, axis=1, kind="stable")[:, :n]
        row = np.repeat(np.arange(len(left)), chosen.shape[1])
        column = chosen.ravel()
        listed = score[row, column] > -np.inf
        row, column = row[listed], column[listed]
        return pd.DataFrame(
            {
                "key": left["key"].to_numpy()[row],
                "peer": right["key"].to_numpy()[column],
                "correlation": found[row, column],
                "common": common[row, column],
            }
        )

    def tile(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found, common = correlations(left, right, min_common)
        if left is not right:
            return pd.concat([best(left, right, found, common), best(right, left, found.T, common.T)])
        # One half stands for both, as rounding may differ between them.
        found = np.triu(found, 1)
        found += found.T
        np.fill_diagonal(found, np.nan)
        return best(left, right, found, common)

    def compare(blocks: tuple[int, int], group: pd.DataFrame) -> pd.DataFrame:
        first, second = blocks
        group = group.sort_values("key", ignore_index=True)
        left, right = (
            [block.iloc[i : i + series_per_block].reset_index(drop=True) for i in range(0, len(block), series_per_block)]
            for block in (group[group["block"] == place] for place in (first, second))
        )
        pairs = itertools.combinations_with_replacement(left, 2) if first == second else itertools.product(left, right)
        found = [tile(*pair) for pair in pairs]
        return pd.concat(found) if found else pd.DataFrame({"key": [], "peer": [], "correlation": [], "common": []})

    kind = rows.schema[key].dataType.simpleString()
    found = dealt.groupBy("first", "second").applyInPandas(compare, f"key {kind}, peer {kind}, correlation double, common long")
    kept = top_per_key(found, "key", [F.col("correlation").desc(), F.col("peer")], n)
    return kept.withColumnRenamed("key", key)
