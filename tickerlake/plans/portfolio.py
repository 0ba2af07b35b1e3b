"""User holdings: append a batch of holdings, report refused rows, summarise portfolios.

Coins are matched exactly against the snapshot table ('AURONIX' and
'auronix ' are unknown coins). Existing holdings are never rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.merge import append_new_keys, stored_rows
from tickerlake.operators.ranking import top_per_key
from tickerlake.plans.labels import attach_labels
from tickerlake.plans.news import market_coins
from tickerlake.sources import storage
from tickerlake.sources.warehouse import Warehouse

HOLDING_COLUMNS = ["id", "user_id", "coin_id", "quantity", "avg_cost", "updated_at"]


def batch_preference() -> list:
    """Fixed choice when a batch repeats an id with different content."""
    return [
        F.col("updated_at").desc_nulls_last(),
        F.col("coin_id").asc_nulls_last(),
        F.col("user_id").asc_nulls_last(),
        F.col("quantity").desc_nulls_last(),
        F.col("avg_cost").desc_nulls_last(),
    ]


def _timestamp(value: str | dt.datetime | Column | None) -> Column:
    if value is None:
        return F.current_timestamp().cast("timestamp_ntz")
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    return F.lit(str(value)).cast("timestamp_ntz")


def holdings_to_append(
    existing: DataFrame, batch: DataFrame, coins: DataFrame, as_of
) -> DataFrame:
    """Batch rows to add: new id, known coin, one row per id, NULL ``updated_at`` set to ``as_of``."""
    fresh = batch.join(existing.select("id"), "id", "left_anti").join(
        coins.select("coin_id"), "coin_id", "left_semi"
    )
    single = top_per_key(fresh, "id", batch_preference())
    return single.select(
        "id", "user_id", "coin_id", "quantity", "avg_cost",
        F.coalesce(F.col("updated_at"), _timestamp(as_of)).alias("updated_at"),
    )


def append_holdings(wh: Warehouse, as_of=None) -> DataFrame:
    """The portfolio after appending the batch: existing rows unchanged plus accepted batch rows.

    ``as_of`` fills a missing ``updated_at``; by default the time of the run.
    """
    existing = wh.portfolio.select(*HOLDING_COLUMNS)
    added = holdings_to_append(existing, wh.portfolio_inserts, market_coins(wh), as_of)
    return existing.unionByName(added)


def holding_rejects(wh: Warehouse) -> DataFrame:
    """Batch rows the append refuses, with the reason ('existing_id' before 'unknown_coin')."""
    existing = wh.portfolio.select("id").distinct().withColumn("_exists", F.lit(True))
    coins = market_coins(wh).withColumn("_known", F.lit(True))
    flagged = wh.portfolio_inserts.join(existing, "id", "left").join(coins, "coin_id", "left")
    reason = F.when(F.col("_exists"), F.lit("existing_id")).when(
        F.col("_known").isNull(), F.lit("unknown_coin")
    )
    return flagged.select("id", "user_id", "coin_id", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def latest_prices(wh: Warehouse) -> DataFrame:
    """Each coin's price on its newest snapshot with a timestamp and a positive price."""
    priced = wh.coin_metrics.filter(F.col("api_timestamp").isNotNull() & (F.col("price_usd") > 0))
    return priced.groupBy("coin_id").agg(F.max_by("price_usd", "api_timestamp").alias("price"))


def _valued(wh: Warehouse, user_id: int | None) -> DataFrame:
    """Holdings with price, market value and profit; each is NULL where a term is unknown."""
    holdings = wh.portfolio if user_id is None else wh.portfolio.filter(F.col("user_id") == user_id)
    value = F.col("quantity") * F.col("price")
    return (
        holdings.join(latest_prices(wh), "coin_id", "left")
        .withColumn("market_value", value)
        .withColumn("profit", value - F.col("quantity") * F.col("avg_cost"))
    )


def portfolio_holdings(wh: Warehouse, user_id: int | None = None) -> DataFrame:
    """Each holding with its coin's label, current price, value and profit; of one user if given."""
    return attach_labels(_valued(wh, user_id), wh).select(
        "id", "user_id", "coin_id", "name", "symbol", "quantity", "avg_cost",
        "price", "market_value", "profit", "updated_at",
    )


def portfolio_summary(wh: Warehouse, user_id: int | None = None) -> DataFrame:
    """Per user: number of holdings, market value, and profit; for one user if given.

    ``market_value`` adds up the holdings with a known price. Profit compares
    value and cost of the same holdings, those with a known cost as well:
    ``cost_basis``, ``profit`` and ``profit_pct`` cover them, and
    ``without_cost`` counts the priced holdings left out.
    """
    valued = F.col("market_value").isNotNull()
    compared = F.col("profit").isNotNull()
    per_user = _valued(wh, user_id).groupBy("user_id").agg(
        F.count("*").alias("holdings"),
        F.count_if(valued).alias("priced_holdings"),
        F.count_if(~valued).alias("unpriced_holdings"),
        F.count_if(valued & ~compared).alias("without_cost"),
        F.sum("market_value").alias("market_value"),
        F.sum(F.when(compared, F.col("quantity") * F.col("avg_cost"))).alias("cost_basis"),
        F.sum("profit").alias("profit"),
    )
    percent = F.try_divide(F.col("profit"), F.col("cost_basis")) * 100.0
    return per_user.withColumn("profit_pct", percent).orderBy("user_id")


# Days whose prices and values travel together in one row.
DAYS_TOGETHER = 16


def _carried_closes(closes: DataFrame, first: int, last: int) -> DataFrame:
    """The newest close of each coin on every day from ``first`` to ``last``, in stretches of days.

    ``closes`` has ``coin_id``, ``day`` and ``close``, one row for each coin and
    day. A close is valid until the day before the next one, so it fills its part
    of the stretches it reaches into, and no row is made for a single day.
    """
    following = Window.partitionBy("coin_id").orderBy("day")
    until = F.coalesce(F.lead("day").over(following) - 1, F.lit(last))
    valid = closes.withColumn("until", F.least(until, F.lit(last))).withColumn("day", F.greatest("day", F.lit(first)))
    stretches = F.sequence(F.floor(F.col("day") / DAYS_TOGETHER), F.floor(F.col("until") / DAYS_TOGETHER))
    reached = valid.filter("day <= until").withColumn("stretch", F.explode(stretches))

    def on(place: int) -> Column:
        day = F.col("stretch") * DAYS_TOGETHER + place
        return F.max(F.when(day.between(F.col("day"), F.col("until")), F.col("close")))

    return reached.groupBy("coin_id", "stretch").agg(F.array(*map(on, range(DAYS_TOGETHER))).alias("closes"))


def portfolio_value_history(
    wh: Warehouse, user_id: int | None = None, start_date: str | dt.date | None = None, end_date: str | dt.date | None = None
) -> DataFrame:
    """The value of each user's present holdings on every day from ``start_date`` to ``end_date``.

    By default from the first to the last day with a bar. A holding counts with
    its coin's newest close up to that day; ``unpriced`` is the number of the
    user's holdings without a quantity or such a close. Days come from the calendar.
    """
    days = wh.dates.select("date_id", "full_date", F.unix_date("full_date").alias("day"))
    bars = wh.price_history.join(F.broadcast(days), "date_id")
    bounds = [None if date is None else dt.date.fromisoformat(str(date)).toordinal() - dt.date(1970, 1, 1).toordinal() for date in (start_date, end_date)]
    if None in bounds:
        reached = bars.agg(F.min("day"), F.max("day")).first()
        bounds = [given if given is not None else found for given, found in zip(bounds, reached)]
    first, last = (0, -1) if None in bounds else bounds
    calendar = days.filter(F.col("day").between(first, last)).select("full_date", "day").distinct()
    stretch = F.floor(F.col("day") / DAYS_TOGETHER).alias("stretch")
    calendar = calendar.groupBy(stretch).agg(F.collect_list(F.struct("full_date", (F.col("day") % DAYS_TOGETHER).alias("place"))).alias("days"))

    holdings = wh.portfolio if user_id is None else wh.portfolio.filter(F.col("user_id") == user_id)
    # A user's holdings of one coin share its price, so they are added up first.
    amounts = holdings.groupBy("user_id", "coin_id").agg(F.sum("quantity").alias("quantity"), F.count("quantity").alias("counted"))
    closes = bars.filter(F.col("close").isNotNull()).groupBy("coin_id", "day").agg(F.max("close").alias("close"))
    priced = amounts.filter("counted > 0").join(_carried_closes(closes, first, last), "coin_id")
    # Every user has a row in every stretch, also without any price.
    users = holdings.groupBy("user_id").agg(F.count("*").alias("holdings"))
    every = users.withColumn("stretch", F.explode(F.sequence(F.lit(first // DAYS_TOGETHER).cast("long"), F.lit(last // DAYS_TOGETHER).cast("long"))))
    rows = priced.select("user_id", "stretch", "quantity", "counted", "closes").unionByName(every, allowMissingColumns=True)

    def on(place: int) -> Column:
        close = F.get("closes", F.lit(place))
        return F.struct(
            F.sum(F.col("quantity") * close).alias("market_value"),
            F.coalesce(F.sum(F.when(close.isNotNull(), F.col("counted"))), F.lit(0)).alias("priced"),
        )

    # Dealt out first: adding up where a coin's holders meet would keep sums for all of them in one task.
    rows = rows.repartition("user_id", "stretch")
    values = rows.groupBy("user_id", "stretch").agg(F.max("holdings").alias("holdings"), F.array(*map(on, range(DAYS_TOGETHER))).alias("values"))
    dated = values.join(F.broadcast(calendar), "stretch").select("user_id", "holdings", "values", F.inline("days"))
    value = F.get("values", F.col("place"))
    return dated.select(
        "user_id", F.col("full_date").alias("date"), value.market_value.alias("market_value"),
        (F.col("holdings") - value.priced).alias("unpriced"),
    )


# Reference SQL (DuckDB) for the jobs above; ``{as_of}`` is the timestamp literal.
APPEND_HOLDINGS_SQL_TEMPLATE = """
WITH coins AS (SELECT DISTINCT coin_id FROM fact_coin_metrics),
fresh AS (
  SELECT b.* FROM portfolio_inserts b
  WHERE b.id NOT IN (SELECT id FROM portfolio)
    AND b.coin_id IN (SELECT coin_id FROM coins)
), single AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
    coin_id ASC NULLS LAST, user_id ASC NULLS LAST, quantity DESC NULLS LAST,
    avg_cost DESC NULLS LAST) AS rn
  FROM fresh
)
SELECT id, user_id, coin_id, quantity, avg_cost, updated_at FROM portfolio
UNION ALL
SELECT id, user_id, coin_id, quantity, avg_cost,
  coalesce(updated_at, TIMESTAMP '{as_of}') AS updated_at
FROM single WHERE rn = 1
"""

PORTFOLIO_VALUE_HISTORY_SQL = """
WITH bars AS (
  SELECT coin_id, full_date, max(close) AS close FROM fact_price_history JOIN dim_dates USING (date_id) GROUP BY ALL
), days AS (
  SELECT full_date AS date FROM dim_dates
  WHERE full_date BETWEEN (SELECT min(full_date) FROM bars) AND (SELECT max(full_date) FROM bars)
), valued AS (
  SELECT p.user_id, d.date, p.quantity * b.close AS value
  FROM portfolio p CROSS JOIN days d
  ASOF LEFT JOIN (SELECT * FROM bars WHERE close IS NOT NULL) b ON b.coin_id = p.coin_id AND b.full_date <= d.date
)
SELECT user_id, date, sum(value) AS market_value, count(*) - count(value) AS unpriced
FROM valued GROUP BY user_id, date
"""

HOLDING_REJECTS_SQL = """
WITH coins AS (SELECT DISTINCT coin_id FROM fact_coin_metrics),
ids AS (SELECT DISTINCT id FROM portfolio)
SELECT b.id, b.user_id, b.coin_id,
  CASE WHEN i.id IS NOT NULL THEN 'existing_id' ELSE 'unknown_coin' END AS reason
FROM portfolio_inserts b
LEFT JOIN ids i ON i.id = b.id
LEFT JOIN coins c ON c.coin_id = b.coin_id
WHERE i.id IS NOT NULL OR c.coin_id IS NULL
"""


def append_holdings_to_table(
    spark, table_dir: str, seed: DataFrame, batch: DataFrame, coins: DataFrame, as_of
) -> DataFrame:
    """Append accepted batch holdings to the portfolio table at ``table_dir``.

    The table is created from ``seed`` (the current holdings, declared schema)
    until a first write has been completed. Existing rows are never rewritten;
    ids already stored are skipped, so a rerun, also of a run that stopped
    half-way, appends nothing twice.
    """
    seed = seed.select(*HOLDING_COLUMNS)
    if storage.is_committed_table(spark, table_dir):
        existing = stored_rows(spark, table_dir, seed.schema)
    else:
        existing = append_new_keys(spark, table_dir, seed, ["id"])
    added = holdings_to_append(existing, batch, coins, as_of)
    return append_new_keys(spark, table_dir, added, ["id"])
