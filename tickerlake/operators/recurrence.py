"""Fading sums over a series, computed in stretches instead of row by row.

A fading sum keeps a share of its last value and adds the next input:
``y[t] = keep * y[t - 1] + input[t]``. Exponential averages are of this kind. A
series is cut into stretches of ``STRETCH`` rows, each summed from zero by a
window function; the sums before it then reach into a stretch by a known power
of ``keep``. So stretches of one series can be worked out by different tasks, in
any order.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STRETCH = 256
# What fades below this share no longer changes a double.
NEGLIGIBLE = 1e-18


def fading_sums(series: DataFrame, key: str, position: str, sums: Mapping[str, tuple[str, float]]) -> DataFrame:
    """Add a fading sum to every row of each key's series.

    ``position`` numbers the rows of a key from 0 without gaps. ``sums`` maps the
    name of a new column to its input column and ``keep``, a share from 0.1 to below 1
    (powers of smaller ones leave the range of a double). A null input adds nothing.
    """
    for _, keep in sums.values():
        if not 0.1 <= keep < 1:
            raise ValueError(f"keep must be at least 0.1 and below 1, got {keep}")
    place = F.col(position) % STRETCH
    placed = series.withColumn("_stretch", F.floor(F.col(position) / STRETCH))
    so_far = Window.partitionBy(key, "_stretch").orderBy(position).rowsBetween(Window.unboundedPreceding, 0)
    own = placed.withColumns(
        {
            name: F.sum(F.coalesce(F.col(source), F.lit(0.0)) * F.pow(F.lit(keep), -place)).over(so_far) * F.pow(F.lit(keep), place)
            for name, (source, keep) in sums.items()
        }
    )
    # The last value of each full stretch, with what reaches it from the stretches before.
    ends = own.filter(place == STRETCH - 1).select(key, "_stretch", *(F.col(name).alias(f"_{name}") for name in sums))
    earlier = Window.partitionBy(key).orderBy("_stretch")
    carried = {}
    for name, (_, keep) in sums.items():
        reaching = math.ceil(math.log(NEGLIGIBLE) / (STRETCH * math.log(keep)))
        terms = [F.lag(f"_{name}", back, 0.0).over(earlier) * keep ** (STRETCH * back) for back in range(reaching + 1)]
        carried[f"_{name}"] = sum(terms[1:], F.col(f"_{name}"))
    before = ends.withColumns(carried).withColumn("_stretch", F.col("_stretch") + 1)
    joined = own.join(before, [key, "_stretch"], "left")
    return joined.select(
        *series.columns,
        *(
            (F.col(name) + F.coalesce(F.col(f"_{name}"), F.lit(0.0)) * F.pow(F.lit(keep), place + 1)).alias(name)
            for name, (_, keep) in sums.items()
        ),
    )
