"""Price alerts: each time a coin has moved far enough since its last alert.

Whether a price raises an alert depends on the alert before it, back to the
coin's first price. To keep long histories out of a single task, days are
summarised first. An alert can only start at a price higher or lower than all
before it that day, so those few prices, each with the base that the rest of the
day would lead to from there, tell what a day does to any base. One pass over the
summaries gives the base each day opens with, and all days are then worked out apart.

Both the prices and the alerts are kept in tables. A batch works out its coins anew
from the first day that it touches, so late prices correct what follows them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators.merge import merge_by_key
from tickerlake.streaming.incremental import run_until_caught_up, stored_as, table_stream, versioned_upsert

_ALERTS = "array<struct<alerted_at: timestamp_ntz, base_price: double, price: double>>"
_DAYS = f"coin_id string, day date, closing_base double, alerts {_ALERTS}"


def _change(price: Column, base: Column) -> Column:
    return (price - base) / base * 100


def _alerting(price: Column, base: Column, threshold: float) -> Column:
    return F.abs(_change(price, base)) >= threshold


def _summary(held: Column, threshold: float) -> Column:
    """The day's prices beyond all before them, each with the base that the day would close with from there."""
    start = F.struct(
        F.lit(float("inf")).alias("low"), F.lit(0.0).alias("high"), F.array().cast("array<struct<at: timestamp_ntz, price: double>>").alias("found")
    )

    def further(seen: Column, row: Column) -> Column:
        beyond = (row.price < seen.low) | (row.price > seen.high)
        return F.struct(
            F.least(seen.low, row.price).alias("low"),
            F.greatest(seen.high, row.price).alias("high"),
            F.when(beyond, F.array_append(seen.found, row)).otherwise(seen.found).alias("found"),
        )

    def closing(first: Column) -> Column:
        later = F.filter(held, lambda row: row["at"] > first["at"])
        return F.aggregate(later, first.price, lambda base, row: F.when(_alerting(row.price, base, threshold), row.price).otherwise(base))

    extremes = F.aggregate(held, start, further).found
    return F.transform(extremes, lambda row: F.struct(row.price.alias("price"), closing(row).alias("closing")))


def alerts_by_day(prices: DataFrame, bases: DataFrame, threshold: float) -> DataFrame:
    """Alerts of each coin and day, and the base the day closes with.

    ``prices`` has one ``price`` for each ``coin_id`` and ``at``; ``bases`` the
    ``base`` of coins that had prices before. Other coins start from their first price.
    """
    days = prices.groupBy("coin_id", F.to_date("at").alias("day")).agg(F.array_sort(F.collect_list(F.struct("at", "price"))).alias("held"))
    # One short summary for each calendar day, so a coin's fit one task.
    summaries = days.select("coin_id", F.struct("day", _summary(F.col("held"), threshold).alias("extremes")).alias("summary"))
    by_coin = summaries.groupBy("coin_id").agg(F.array_sort(F.collect_list("summary")).alias("summaries")).join(bases, "coin_id", "left")
    start = F.struct(F.col("base").alias("base"), F.array().cast("array<struct<day: date, opening: double>>").alias("days"))

    def next_day(state: Column, summary: Column) -> Column:
        hit = F.filter(summary.extremes, lambda row: state.base.isNull() | _alerting(row.price, state.base, threshold))
        opened = F.struct(summary.day.alias("day"), state.base.alias("opening"))
        return F.struct(F.coalesce(F.get(hit, F.lit(0)).closing, state.base).alias("base"), F.array_append(state.days, opened).alias("days"))

    opening = by_coin.select("coin_id", F.inline(F.aggregate("summaries", start, next_day).days))
    none = F.array().cast(_ALERTS)
    state = F.struct(F.coalesce("opening", F.col("held")[0].price).alias("base"), none.alias("alerts"))

    def next_price(state: Column, row: Column) -> Column:
        alert = F.struct(row["at"].alias("alerted_at"), state.base.alias("base_price"), row.price.alias("price"))
        raised = F.struct(row.price.alias("base"), F.array_append(state.alerts, alert).alias("alerts"))
        return F.when(_alerting(row.price, state.base, threshold), raised).otherwise(state)

    found = days.join(opening, ["coin_id", "day"]).withColumn("found", F.aggregate("held", state, next_price))
    return found.select("coin_id", "day", F.col("found.base").alias("closing_base"), "found.alerts")


def price_alerts_stream(
    spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str, threshold: float = 10.0
) -> DataFrame:
    """An alert for each time a coin's price has moved ``threshold`` percent since its last alert, kept current from a stream.

    Snapshots without a time or a positive, finite price are ignored; of several
    prices at one time the highest counts. A coin's first price is its first base.
    ``table_dir`` gets two tables, ``prices`` and ``alerts``.
    """
    price = F.col("price_usd")
    stream = table_stream(spark, source, "fact_coin_metrics").filter(
        F.col("api_timestamp").isNotNull() & (price > 0) & (price < float("inf"))
    )
    stream = stream.select("coin_id", F.col("api_timestamp").alias("at"), price.alias("price"), F.to_date("api_timestamp").alias("day"))
    store_alerts = versioned_upsert(spark, f"{table_dir}/alerts", ["coin_id", "day"], "day")

    def write(batch: DataFrame, batch_id: int) -> None:
        first_day = batch.agg(F.min("day")).first()[0]
        if first_day is None:
            return
        stored = merge_by_key(spark, f"{table_dir}/prices", batch, ["coin_id", "at"], [F.col("price").desc()], "day")
        touched = batch.groupBy("coin_id").agg(F.min("day").alias("since"))
        prices = stored.filter(F.col("day") >= F.lit(first_day)).join(touched, "coin_id").filter("day >= since")
        before = stored_as(spark, f"{table_dir}/alerts", _DAYS).join(touched, "coin_id").filter("day < since")
        bases = before.groupBy("coin_id").agg(F.max_by("closing_base", "day").alias("base"))
        store_alerts(alerts_by_day(prices.select("coin_id", "at", "price"), bases, threshold), batch_id)

    run_until_caught_up(stream, write, checkpoint_dir)
    alerts = stored_as(spark, f"{table_dir}/alerts", _DAYS).select("coin_id", F.inline("alerts"))
    return alerts.withColumn("change_pct", _change(F.col("price"), F.col("base_price")))
