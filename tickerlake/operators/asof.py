"""As-of join with a time limit: the newest reading before each moment.

Time is cut into stretches of ``days`` days, the limit itself, so that what a
moment looks for lies in its own stretch or is the last reading of the one
before. That last reading is carried over, and each stretch of each key is then
answered on its own: readings and moments stand in one sorted line, and a moment
takes the reading last passed. A key that holds much of all rows is spread over
its stretches, and no pair of reading and moment is ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def newest_within(moments: DataFrame, readings: DataFrame, key: str, value: str, days: int = 1) -> DataFrame:
    """Each moment with the newest reading of its key, at most ``days`` days old.

    ``moments`` has ``key`` and ``at``; ``readings`` has ``key``, ``at`` and
    ``value``. A reading counts if it is not later than the moment and later than
    ``days`` days before it. Returns the columns of ``moments`` and ``value``,
    which is null where no reading counts. Of readings at the same time, the
    highest is taken. Rows with a null time take no part in ``readings`` and find
    nothing in ``moments``.
    """
    stretch = F.floor(F.unix_date(F.to_date("at")) / days)
    known = readings.filter(F.col("at").isNotNull() & F.col(value).isNotNull()).select(
        key, stretch.alias("_stretch"), F.struct("at", value).alias("_reading")
    )
    last = known.groupBy(key, "_stretch").agg(F.max("_reading").alias("_reading"))
    carried = last.withColumn("_stretch", F.col("_stretch") + 1)
    asked = moments.select(key, stretch.alias("_stretch"), F.struct("*").alias("_moment"))
    line = known.unionByName(carried).unionByName(asked, allowMissingColumns=True)
    # At the same time, readings come before moments.
    order = F.coalesce("_moment.at", "_reading.at"), F.col("_moment").isNotNull(), F.col(f"_reading.{value}")
    passed = Window.partitionBy(key, "_stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = line.withColumn("_reading", F.last("_reading", ignorenulls=True).over(passed)).filter("_moment is not null")
    recent = F.col("_reading.at") > F.col("_moment.at") - F.make_dt_interval(F.lit(days))
    return found.select("_moment.*", F.when(recent, F.col(f"_reading.{value}")).alias(value))
