"""Per-coin price jobs: candles, sparklines, valuation metrics and history gaps.

Bars reach the calendar through a broadcast join with ``dim_dates`` (one row
per day: a bounded table), which also drops bars whose ``date_id`` the calendar
does not know. Filters on the calendar side (start date, last seven keys) prune
the fact scan through dynamic partition pruning when the bars are stored
partitioned by ``date_id``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.expressions import nan_to_zero, pct_change, round_half_up
from tickerlake.operators.ranking import top_per_key
from tickerlake.operators.resample import resample_ohlcv
from tickerlake.sources.warehouse import Warehouse

OHLCV = ["open", "high", "low", "close", "volume"]
CANDLE_COLUMNS = ["coin_id", "date", *OHLCV]
GRANULARITIES = ("daily", "weekly", "monthly")
SPARKLINE_DAYS = 7
COIN_SPARKLINE_N = 30
MIN_CHART_ROWS = 2

# Time-range codes of the history chart, exact and case-sensitive: these pick
# daily or weekly candles; every other code picks monthly candles.
DAILY_RANGES = ("1D", "1W", "1M")
WEEKLY_RANGES = ("3M", "1Y")
DEFAULT_TIME_RANGE = "1Y"

METRIC_COLUMNS = [
    "coin_id", "market_cap_usd", "price_usd", "market_cap_change_pct_24h", "volume24",
    "volume_change_pct_24h", "fdv", "vol_per_mkt_cap_24h", "total_supply",
    "max_supply", "circulating_supply",
]


def _as_date(value):
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.date):
        return F.lit(value)
    return F.lit(str(value)).cast("date")


def calendar_start(wh: Warehouse) -> Column:
    """The calendar's first day: a start date that keeps every bar."""
    return wh.dates.agg(F.min("full_date")).scalar()


def dated_bars(
    wh: Warehouse, start_date: str | dt.date | None = None, coin_id: str | None = None
) -> DataFrame:
    """Bars joined to the calendar (``full_date``), from ``start_date`` and for one coin if given."""
    bars = wh.price_history
    if coin_id is not None:
        bars = bars.filter(F.col("coin_id") == F.lit(coin_id))
    dates = wh.dates.select("date_id", "full_date")
    if start_date is not None:
        dates = dates.filter(F.col("full_date") >= _as_date(start_date))
    return bars.join(F.broadcast(dates), "date_id")


def candles(
    wh: Warehouse, granularity: str, start_date: str | dt.date | None, coin_id: str | None = None
) -> DataFrame:
    """Candles of one granularity ('daily', 'weekly' or 'monthly') in no particular order."""
    bars = dated_bars(wh, start_date, coin_id)
    if granularity != "daily":
        unit = {"weekly": "week", "monthly": "month"}[granularity]
        return resample_ohlcv(bars, unit).select(*CANDLE_COLUMNS)
    return bars.select(
        "coin_id",
        F.col("full_date").alias("date"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in OHLCV],
    )


def candles_daily(
    wh: Warehouse, start_date: str | dt.date | None, coin_id: str | None = None
) -> DataFrame:
    """Daily candles from ``start_date`` (None: all history): one row per bar, NULLs as 0."""
    return candles(wh, "daily", start_date, coin_id).orderBy("coin_id", "date")


def candles_weekly(
    wh: Warehouse, start_date: str | dt.date, coin_id: str | None = None
) -> DataFrame:
    """Monday-based weekly candles from bars on or after ``start_date``."""
    return candles(wh, "weekly", start_date, coin_id).orderBy("coin_id", "date")


def candles_monthly(
    wh: Warehouse, start_date: str | dt.date, coin_id: str | None = None
) -> DataFrame:
    """Calendar-month candles from bars on or after ``start_date``."""
    return candles(wh, "monthly", start_date, coin_id).orderBy("coin_id", "date")


def price_history(
    wh: Warehouse,
    start_date: str | dt.date,
    time_range: str | None = DEFAULT_TIME_RANGE,
    coin_id: str | None = None,
) -> DataFrame:
    """History chart candles: the time-range code picks the granularity only."""
    if time_range in DAILY_RANGES:
        return candles_daily(wh, start_date, coin_id)
    if time_range in WEEKLY_RANGES:
        return candles_weekly(wh, start_date, coin_id)
    return candles_monthly(wh, start_date, coin_id)


def tagged_candles(wh: Warehouse, start_date: str | dt.date | None) -> DataFrame:
    """Candles of every granularity and coin, tagged by granularity, in no particular order."""
    tagged = [
        candles(wh, name, start_date).withColumn("granularity", F.lit(name)) for name in GRANULARITIES
    ]
    return reduce(DataFrame.unionByName, tagged).select("granularity", *CANDLE_COLUMNS)


def candles_all_granularities(wh: Warehouse, start_date: str | dt.date | None) -> DataFrame:
    """Daily, weekly and monthly candles of every coin in one result, tagged by granularity."""
    return tagged_candles(wh, start_date).orderBy("granularity", "coin_id", "date")


def sparklines(wh: Warehouse, days: int = SPARKLINE_DAYS) -> DataFrame:
    """Per coin, the closes of the last ``days`` date keys of the bars, oldest first.

    The window ends at the table-wide largest ``date_id``. NULL closes stay in
    the list; each repeated bar contributes its copy. Lists are bounded by the
    window length, so the per-coin collection never grows with history.
    """
    bars = wh.price_history
    # The bound is computed inside the subquery, so that it reaches the scan as a value.
    first = bars.agg(F.max("date_id") - (days - 1)).scalar()
    recent = bars.filter(F.col("date_id") >= first).join(F.broadcast(wh.dates.select("date_id", "full_date")), "date_id")
    points = F.array_sort(F.collect_list(F.struct("full_date", "close")))
    return recent.groupBy("coin_id").agg(
        F.transform(points, lambda p: p["close"]).alias("sparkline_prices")
    )


def coin_sparkline(
    wh: Warehouse, coin_id: str | None = None, n: int = COIN_SPARKLINE_N
) -> DataFrame:
    """Per coin, its ``n`` most recent bars (its own latest, not a table-wide day) as (date, close)."""
    bars = dated_bars(wh, coin_id=coin_id).select("coin_id", "full_date", "close")
    recent = top_per_key(
        bars,
        "coin_id",
        [F.col("full_date").desc(), F.col("close").desc_nulls_last()],
        n,
    )
    return recent.select(
        "coin_id", F.col("full_date").alias("date"), F.col("close").alias("price")
    ).orderBy("coin_id", "date")


def chart_frame(records: DataFrame, key: str = "coin_id") -> DataFrame:
    """Chart-ready series from candle records of any column types.

    ``records`` carries ``key``, ``date`` and any of ``open, high, low, close,
    volume`` as numbers or text. Dates are parsed (text through a lenient
    parser), values become doubles with unparseable text, NULL and NaN as 0.0,
    missing value columns become 0.0, and columns are renamed ``Open`` ...
    ``Volume``. A series with an unparseable or missing date, or with fewer
    than two rows, is dropped whole; other series are unaffected. Per-series
    checks are a partial aggregation joined back on the key.
    """
    date_type = dict(records.dtypes)["date"]
    if date_type == "string":
        parsed = F.to_date(F.try_to_timestamp(F.col("date")))
    else:
        parsed = F.col("date").cast("date")
    values = []
    for name in OHLCV:
        if name in records.columns:
            values.append(nan_to_zero(F.col(name).try_cast("double")).alias(name.capitalize()))
        else:
            values.append(F.lit(0.0).alias(name.capitalize()))
    typed = records.select(key, parsed.alias("date"), *values)
    health = typed.groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(F.col("date").isNull(), 1)).alias("_bad_dates"),
    )
    usable = health.filter(
        (F.col("_rows") >= MIN_CHART_ROWS) & (F.col("_bad_dates") == 0)
    ).select(key)
    return typed.join(usable, key, "left_semi").orderBy(key, "date")


def chart_series(
    wh: Warehouse, start_date: str | dt.date | None, coin_id: str | None = None
) -> DataFrame:
    """Chart-ready daily series: capitalised OHLCV, NULL/NaN as 0, series under 2 rows dropped."""
    bars = dated_bars(wh, start_date, coin_id)
    return chart_frame(bars.select("coin_id", F.col("full_date").alias("date"), *OHLCV))


def coin_metrics(wh: Warehouse, coin_id: str | None = None) -> DataFrame:
    """Per coin, the latest snapshot's valuation figures and change against the previous snapshot.

    Rows are ordered by (calendar day, api_timestamp with NULL last in its day).
    Only the last two rows per coin are kept, with a partial limit before the
    shuffle, so a coin with a huge history costs no more than any other.
    """
    metrics = wh.coin_metrics
    if coin_id is not None:
        metrics = metrics.filter(F.col("coin_id") == F.lit(coin_id))
    dated = metrics.join(F.broadcast(wh.dates.select("date_id", "full_date")), "date_id")
    last_two = top_per_key(
        dated,
        "coin_id",
        [
            F.col("full_date").desc(),
            F.col("api_timestamp").desc_nulls_first(),
            F.col("market_cap_usd").desc_nulls_last(),
            F.col("volume24").desc_nulls_last(),
            F.col("price_usd").desc_nulls_last(),
            F.col("csupply").desc_nulls_last(),
            F.col("tsupply").desc_nulls_last(),
            F.col("msupply").desc_nulls_last(),
        ],
        n=2,
        rank_col="_pos",
    )
    cur = F.col("_pos") == 1
    prev = F.col("_pos") == 2

    def at(position, column: str):
        return F.max(F.when(position, F.col(column)))

    pairs = last_two.groupBy("coin_id").agg(
        at(cur, "market_cap_usd").alias("market_cap_usd"),
        at(cur, "price_usd").alias("price_usd"),
        at(cur, "volume24").alias("volume24"),
        at(cur, "csupply").alias("csupply"),
        at(cur, "tsupply").alias("tsupply"),
        at(cur, "msupply").alias("msupply"),
        at(prev, "market_cap_usd").alias("_prev_cap"),
        at(prev, "volume24").alias("_prev_volume"),
    )
    return pairs.select(
        "coin_id",
        "market_cap_usd",
        "price_usd",
        round_half_up(pct_change(F.col("market_cap_usd"), F.col("_prev_cap")), 2).alias(
            "market_cap_change_pct_24h"
        ),
        "volume24",
        round_half_up(pct_change(F.col("volume24"), F.col("_prev_volume")), 2).alias(
            "volume_change_pct_24h"
        ),
        (F.col("price_usd") * F.coalesce(F.col("msupply"), F.col("tsupply"))).alias("fdv"),
        F.try_divide(F.col("volume24"), F.col("market_cap_usd")).alias(
            "vol_per_mkt_cap_24h"
        ),
        F.col("tsupply").alias("total_supply"),
        F.col("msupply").alias("max_supply"),
        F.col("csupply").alias("circulating_supply"),
    )


def coin_detail(wh: Warehouse) -> DataFrame:
    """Coin page data: every coin's metrics plus its last-30-bar close list (empty if none)."""
    series = coin_sparkline(wh).groupBy("coin_id").agg(
        F.array_sort(F.collect_list(F.struct("date", "price"))).alias("_points")
    )
    joined = coin_metrics(wh).join(series, "coin_id", "left")
    prices = F.transform(F.col("_points"), lambda p: p["price"])
    return joined.select(
        *METRIC_COLUMNS,
        F.coalesce(prices, F.array().cast("array<double>")).alias("sparkline"),
    )


def price_history_gaps(wh: Warehouse) -> DataFrame:
    """Runs of missing days inside each coin's bar history.

    Works on distinct (coin, day) keys, so a coin's window holds at most one
    row per calendar day however many bars repeat.
    """
    days = wh.price_history.select("coin_id", "date_id").distinct()
    following = F.lead("date_id").over(Window.partitionBy("coin_id").orderBy("date_id"))
    steps = days.withColumn("_next", following)
    gaps = steps.filter(F.col("_next") - F.col("date_id") > 1)
    return gaps.select(
        "coin_id",
        (F.col("date_id") + 1).alias("gap_start"),
        (F.col("_next") - 1).alias("gap_end"),
        (F.col("_next") - F.col("date_id") - 1).alias("missing_days"),
    ).orderBy("coin_id", "gap_start")


# Reference SQL (DuckDB) for the jobs above. ``{start}`` is a DATE expression;
# the ``*_SQL`` constants use the calendar's first day, which keeps every bar.
CALENDAR_START_SQL = "(SELECT min(full_date) FROM dim_dates)"

_DATED_BARS_SQL = """
SELECT f.coin_id, d.full_date, f.open, f.high, f.low, f.close, f.volume
FROM fact_price_history f JOIN dim_dates d ON d.date_id = f.date_id
WHERE d.full_date >= {start}
"""

CANDLES_DAILY_SQL_TEMPLATE = """
SELECT coin_id, full_date AS date, coalesce(open, 0.0) AS open, coalesce(high, 0.0) AS high,
  coalesce(low, 0.0) AS low, coalesce(close, 0.0) AS close, coalesce(volume, 0.0) AS volume
FROM ({bars}) b ORDER BY coin_id, date
"""

CANDLES_BUCKET_SQL_TEMPLATE = """
SELECT coin_id, CAST(date_trunc('{unit}', full_date) AS DATE) AS date,
  first(open ORDER BY full_date, open NULLS FIRST) AS open, max(high) AS high,
  min(low) AS low, last(close ORDER BY full_date, close NULLS FIRST) AS close,
  sum(volume) AS volume
FROM ({bars}) b GROUP BY coin_id, CAST(date_trunc('{unit}', full_date) AS DATE)
ORDER BY coin_id, date
"""


def candles_sql(granularity: str, start: str = CALENDAR_START_SQL) -> str:
    """Reference SQL of the daily, weekly or monthly candles from ``start``."""
    bars = _DATED_BARS_SQL.format(start=start)
    if granularity == "daily":
        return CANDLES_DAILY_SQL_TEMPLATE.format(bars=bars)
    unit = {"weekly": "week", "monthly": "month"}[granularity]
    return CANDLES_BUCKET_SQL_TEMPLATE.format(bars=bars, unit=unit)


CANDLES_DAILY_SQL = candles_sql("daily")
CANDLES_WEEKLY_SQL = candles_sql("weekly")
CANDLES_MONTHLY_SQL = candles_sql("monthly")

CANDLES_ALL_GRANULARITIES_SQL = f"""
SELECT * FROM (
  SELECT 'daily' AS granularity, * FROM ({CANDLES_DAILY_SQL})
  UNION ALL SELECT 'weekly', * FROM ({CANDLES_WEEKLY_SQL})
  UNION ALL SELECT 'monthly', * FROM ({CANDLES_MONTHLY_SQL})
) u ORDER BY granularity, coin_id, date
"""

SPARKLINES_SQL = f"""
WITH l AS (SELECT max(date_id) AS m FROM fact_price_history)
SELECT f.coin_id, list(f.close ORDER BY d.full_date, f.close NULLS FIRST) AS sparkline_prices
FROM fact_price_history f JOIN dim_dates d ON d.date_id = f.date_id, l
WHERE f.date_id BETWEEN l.m - {SPARKLINE_DAYS - 1} AND l.m
GROUP BY f.coin_id
"""

COIN_SPARKLINE_SQL = f"""
SELECT coin_id, date, price FROM (
  SELECT f.coin_id, d.full_date AS date, f.close AS price,
    row_number() OVER (PARTITION BY f.coin_id ORDER BY d.full_date DESC,
      f.close DESC NULLS LAST) AS rn
  FROM fact_price_history f JOIN dim_dates d ON d.date_id = f.date_id
) t WHERE rn <= {COIN_SPARKLINE_N} ORDER BY coin_id, date
"""

CHART_SERIES_SQL = f"""
WITH b AS ({_DATED_BARS_SQL.format(start=CALENDAR_START_SQL)}),
n AS (SELECT coin_id FROM b GROUP BY coin_id HAVING count(*) >= {MIN_CHART_ROWS})
SELECT b.coin_id, b.full_date AS date,
  CASE WHEN isnan(open) THEN 0.0 ELSE coalesce(open, 0.0) END AS "Open",
  CASE WHEN isnan(high) THEN 0.0 ELSE coalesce(high, 0.0) END AS "High",
  CASE WHEN isnan(low) THEN 0.0 ELSE coalesce(low, 0.0) END AS "Low",
  CASE WHEN isnan(close) THEN 0.0 ELSE coalesce(close, 0.0) END AS "Close",
  CASE WHEN isnan(volume) THEN 0.0 ELSE coalesce(volume, 0.0) END AS "Volume"
FROM b WHERE b.coin_id IN (SELECT coin_id FROM n)
ORDER BY b.coin_id, date
"""

COIN_METRICS_SQL = """
WITH dated AS (
  SELECT m.*, d.full_date FROM fact_coin_metrics m JOIN dim_dates d ON d.date_id = m.date_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY full_date DESC,
    api_timestamp DESC NULLS FIRST, market_cap_usd DESC NULLS LAST, volume24 DESC NULLS LAST,
    price_usd DESC NULLS LAST, csupply DESC NULLS LAST, tsupply DESC NULLS LAST,
    msupply DESC NULLS LAST) AS rn
  FROM dated
)
SELECT c.coin_id, c.market_cap_usd, c.price_usd,
  CAST(round(CAST((c.market_cap_usd - p.market_cap_usd) / nullif(p.market_cap_usd, 0) * 100.0
    AS DECIMAL(38, 10)), 2) AS DOUBLE) AS market_cap_change_pct_24h,
  c.volume24,
  CAST(round(CAST((c.volume24 - p.volume24) / nullif(p.volume24, 0) * 100.0
    AS DECIMAL(38, 10)), 2) AS DOUBLE) AS volume_change_pct_24h,
  c.price_usd * coalesce(c.msupply, c.tsupply) AS fdv,
  c.volume24 / nullif(c.market_cap_usd, 0) AS vol_per_mkt_cap_24h,
  c.tsupply AS total_supply, c.msupply AS max_supply, c.csupply AS circulating_supply
FROM r c LEFT JOIN r p ON p.coin_id = c.coin_id AND p.rn = 2
WHERE c.rn = 1
"""

COIN_DETAIL_SQL = f"""
WITH s AS (
  SELECT coin_id, list(price ORDER BY date, price NULLS FIRST) AS sparkline
  FROM ({COIN_SPARKLINE_SQL}) t GROUP BY coin_id
)
SELECT m.*, coalesce(s.sparkline, CAST([] AS DOUBLE[])) AS sparkline
FROM ({COIN_METRICS_SQL}) m LEFT JOIN s ON s.coin_id = m.coin_id
"""

PRICE_HISTORY_GAPS_SQL = """
WITH d AS (SELECT DISTINCT coin_id, date_id FROM fact_price_history),
s AS (SELECT coin_id, date_id,
  lead(date_id) OVER (PARTITION BY coin_id ORDER BY date_id) AS nxt FROM d)
SELECT coin_id, date_id + 1 AS gap_start, nxt - 1 AS gap_end,
  CAST(nxt - date_id - 1 AS BIGINT) AS missing_days
FROM s WHERE nxt - date_id > 1 ORDER BY coin_id, gap_start
"""


def coin_period_performance(
    wh: Warehouse, start_date: str | dt.date | None = None, end_date: str | dt.date | None = None
) -> DataFrame:
    """Per coin over a date range (both ends included): return, extreme closes, worst fall from a peak.

    Only positive closes count, each coin and day once. The window that finds
    the peaks holds one row per day, however often bars repeat.
    """
    bars = dated_bars(wh, start_date).filter(F.col("close") > 0)
    if end_date is not None:
        bars = bars.filter(F.col("full_date") <= _as_date(end_date))
    daily = bars.groupBy("coin_id", "full_date").agg(F.max("close").alias("close"))
    until = Window.partitionBy("coin_id").orderBy("full_date")
    peak = F.max("close").over(until)
    per_coin = daily.withColumn("fall", (peak - F.col("close")) / peak * 100.0).groupBy("coin_id").agg(
        F.min("full_date").alias("first_date"),
        F.max("full_date").alias("last_date"),
        F.min_by("close", "full_date").alias("first_close"),
        F.max_by("close", "full_date").alias("last_close"),
        F.max("close").alias("high_close"),
        F.min("close").alias("low_close"),
        F.max("fall").alias("max_drawdown_pct"),
    )
    change = (F.col("last_close") - F.col("first_close")) / F.col("first_close") * 100.0
    return per_coin.select(
        "coin_id", "first_date", "last_date", "first_close", "last_close",
        change.alias("return_pct"), "high_close", "low_close", "max_drawdown_pct",
    ).orderBy("coin_id")


def completed_history(wh: Warehouse) -> DataFrame:
    """One bar per coin and day: the stored one, or else one built from the day's snapshots.

    ``source`` tells which ('bar' or 'snapshot'). Stored bars are kept as they
    are. Snapshots need a timestamp, which also names their day, and a positive price.
    """
    bars = top_per_key(wh.price_history, ["coin_id", "date_id"], [F.col(c).desc_nulls_last() for c in OHLCV])
    taken = wh.coin_metrics.filter(F.col("api_timestamp").isNotNull() & (F.col("price_usd") > 0))
    day = F.unix_date(F.to_date("api_timestamp")).cast("long")
    built = taken.groupBy("coin_id", day.alias("date_id")).agg(
        F.min_by("price_usd", "api_timestamp").alias("open"),
        F.max("price_usd").alias("high"),
        F.min("price_usd").alias("low"),
        F.max_by("price_usd", "api_timestamp").alias("close"),
        F.max_by("volume24", "api_timestamp").alias("volume"),
    )
    missing = built.join(bars.select("coin_id", "date_id"), ["coin_id", "date_id"], "left_anti")
    return bars.select("coin_id", "date_id", *OHLCV, F.lit("bar").alias("source")).unionByName(
        missing.withColumn("source", F.lit("snapshot"))
    )


def write_completed_history(wh: Warehouse, table_dir: str) -> DataFrame:
    """Write the completed history to ``table_dir``, replacing an earlier one, and return it."""
    completed_history(wh).write.mode("overwrite").parquet(table_dir)
    return wh.spark.read.parquet(table_dir)


VOLATILITY_BARS = 31


def coin_volatility(wh: Warehouse, bars: int = VOLATILITY_BARS) -> DataFrame:
    """Per coin, the spread of its daily returns over its last ``bars`` bars.

    Each coin and day counts once (the higher close of repeated bars). Returns
    are close-to-close changes from one day to the next, counted when both
    closes are known and the earlier one is positive; a change over a gap of
    missing days is no daily return and is left out.
    ``volatility_pct`` is their sample standard deviation in percent (NULL with
    fewer than two returns). Each coin keeps only its last ``bars`` bars before
    the return window runs, so the per-coin window is bounded.
    """
    daily = dated_bars(wh).groupBy("coin_id", "full_date").agg(F.max("close").alias("close"))
    recent = top_per_key(daily, "coin_id", [F.col("full_date").desc()], bars)
    ordered = Window.partitionBy("coin_id").orderBy("full_date")
    next_day = F.date_add(F.lag("full_date").over(ordered), 1) == F.col("full_date")
    previous = F.when(next_day, F.lag("close").over(ordered))
    returns = recent.select(
        "coin_id",
        "full_date",
        F.when(previous > 0, F.col("close") / previous - F.lit(1.0)).alias("_return"),
    )
    return returns.groupBy("coin_id").agg(
        F.count("_return").alias("returns"),
        (F.stddev_samp("_return") * F.lit(100.0)).alias("volatility_pct"),
        F.max("full_date").alias("latest_date"),
    ).select(
        "coin_id", F.col("returns").cast("bigint"), "volatility_pct", "latest_date"
    ).orderBy("coin_id")


COIN_VOLATILITY_SQL = f"""
WITH b AS (
  SELECT f.coin_id, d.full_date, max(f.close) AS close,
    row_number() OVER (PARTITION BY f.coin_id ORDER BY d.full_date DESC) AS rn
  FROM fact_price_history f JOIN dim_dates d ON d.date_id = f.date_id
  GROUP BY f.coin_id, d.full_date
), r AS (
  SELECT b.coin_id, b.full_date, CASE WHEN p.close > 0 THEN b.close / p.close - 1.0 END AS ret
  FROM b LEFT JOIN b p ON p.coin_id = b.coin_id AND p.full_date = b.full_date - 1
    AND p.rn <= {VOLATILITY_BARS}
  WHERE b.rn <= {VOLATILITY_BARS}
)
SELECT coin_id, CAST(count(ret) AS BIGINT) AS returns, stddev_samp(ret) * 100.0 AS volatility_pct,
  max(full_date) AS latest_date
FROM r GROUP BY coin_id ORDER BY coin_id
"""
