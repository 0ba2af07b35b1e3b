"""Warehouse checks and clean merges: schema, calendar keys, coin mapping, de-duplication.

Jobs downstream assume a declared schema, consecutive date keys, one bar per
coin and day, and one snapshot per coin and timestamp. These jobs verify or
establish those preconditions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType

from tickerlake.operators.merge import merge_by_key
from tickerlake.operators.ranking import top_per_key
from tickerlake.sources.schemas import TABLE_SCHEMAS
from tickerlake.sources.warehouse import Warehouse

SCHEMA_CHECK_TABLES = (
    "dim_dates", "dim_currencies", "dim_coin_mapping", "fact_coin_metrics",
    "fact_price_history", "fact_market_global", "fact_market_cap", "fact_market_volume",
    "fact_news", "portfolio", "portfolio_inserts",
)

SNAPSHOT_COLUMNS = [
    "coin_id", "api_timestamp", "date_id", "price_usd", "percent_change_24h",
    "percent_change_7d", "market_cap_usd", "volume24", "csupply", "tsupply", "msupply",
]
BAR_COLUMNS = ["coin_id", "date_id", "open", "high", "low", "close", "volume"]


class WarehouseSchemaError(RuntimeError):
    """A warehouse table does not match its declared schema."""


def compare_schema(stored, declared) -> tuple[list[str], list[str], list[str]]:
    """Missing, extra and mistyped column names (sorted, case-sensitive)."""
    stored_types = {f.name: f.dataType.simpleString() for f in stored.fields}
    declared_types = {f.name: f.dataType.simpleString() for f in declared.fields}
    missing = sorted(n for n in declared_types if n not in stored_types)
    extra = sorted(n for n in stored_types if n not in declared_types)
    mistyped = sorted(
        n for n in declared_types
        if n in stored_types and stored_types[n] != declared_types[n]
    )
    return missing, extra, mistyped


def warehouse_schema_check(wh: Warehouse, tables=SCHEMA_CHECK_TABLES) -> DataFrame:
    """One row per table: stored row count and the columns that differ from the declared schema.

    Schemas come from the file footers (compared on the Spark driver, no data
    read); row counts from one aggregate per table, all in a single job.
    """
    def names(values: list[str]):
        return F.array(*[F.lit(v) for v in values]).cast(ArrayType(StringType()))

    checks = None
    for name in tables:
        stored = wh.stored(name)
        missing, extra, mistyped = compare_schema(stored.schema, TABLE_SCHEMAS[name])
        check = stored.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.col("row_count").cast(LongType()).alias("row_count"),
            names(missing).alias("missing_columns"),
            names(extra).alias("extra_columns"),
            names(mistyped).alias("mistyped_columns"),
            F.lit(not (missing or extra or mistyped)).cast(BooleanType()).alias("ok"),
        )
        checks = check if checks is None else checks.unionByName(check)
    return checks.orderBy("table_name")


def require_declared_schemas(wh: Warehouse, tables=SCHEMA_CHECK_TABLES) -> None:
    """Stop before any dependent job runs when a table's stored schema differs.

    Only file footers are read; no data is scanned.
    """
    bad = []
    for name in tables:
        missing, extra, mistyped = compare_schema(wh.stored(name).schema, TABLE_SCHEMAS[name])
        if missing or extra or mistyped:
            bad.append(f"{name}: missing={missing} extra={extra} mistyped={mistyped}")
    if bad:
        raise WarehouseSchemaError("; ".join(bad))


def date_key_check(wh: Warehouse) -> DataFrame:
    """One row telling whether calendar keys are consecutive day numbers."""
    dates = wh.dates
    epoch_day = F.datediff(F.col("full_date"), F.lit("1970-01-01").cast("date"))
    stats = dates.agg(
        F.count(F.lit(1)).alias("days"),
        F.min("full_date").alias("first_date"),
        F.max("full_date").alias("last_date"),
        F.count(F.when(~(F.col("date_id") == epoch_day), 1)).alias("mismatched"),
        F.countDistinct("full_date").alias("_distinct_dates"),
        F.countDistinct("date_id").alias("_distinct_keys"),
    )
    span = F.datediff(F.col("last_date"), F.col("first_date")) + 1
    return stats.select(
        F.col("days").cast("bigint"),
        "first_date",
        "last_date",
        F.col("mismatched").cast("bigint"),
        F.coalesce(span - F.col("_distinct_dates"), F.lit(0)).cast("bigint").alias("missing_days"),
        (F.col("days") - F.col("_distinct_keys")).cast("bigint").alias("repeated_keys"),
    )


def coin_mapping_conflicts(wh: Warehouse) -> DataFrame:
    """Coins whose mapping is ambiguous, repeated or points to an unknown currency."""
    known = wh.currencies.select("currency_id").distinct().withColumn("_known", F.lit(True))
    mapping = wh.coin_mapping.join(known, "currency_id", "left")
    per_coin = mapping.groupBy("coin_id").agg(
        F.array_sort(F.collect_set("currency_id")).alias("currencies"),
        F.array_sort(
            F.collect_set(F.when(F.col("_known").isNull(), F.col("currency_id")))
        ).alias("dangling"),
        F.count(F.lit(1)).alias("_rows"),
        F.min("currency_id").alias("chosen"),
    )
    flagged = per_coin.withColumn(
        "repeated_rows", (F.col("_rows") - F.size("currencies")).cast("bigint")
    ).filter(
        (F.size("currencies") > 1) | (F.size("dangling") > 0) | (F.col("repeated_rows") > 0)
    )
    return flagged.select(
        "coin_id", "currencies", "dangling", "repeated_rows", "chosen"
    ).orderBy("coin_id")


# Referring column and the table whose column of the same name it points to.
REFERENCES = (
    ("fact_coin_metrics.date_id", "dim_dates"),
    ("fact_price_history.date_id", "dim_dates"),
    ("fact_market_global.date_id", "dim_dates"),
    ("fact_market_cap.market_id", "fact_market_global"),
    ("fact_market_volume.market_id", "fact_market_global"),
    ("fact_coin_metrics.coin_id", "dim_coin_mapping"),
    ("dim_coin_mapping.currency_id", "dim_currencies"),
    ("portfolio.coin_id", "fact_coin_metrics"),
)


def broken_references(wh: Warehouse) -> DataFrame:
    """Keys that point to no row of the table they refer to, with the number of rows holding them.

    Joins drop such rows or leave them unlabelled. NULL keys count as missing.
    Keys are counted before they meet the other table, so a frequent key is one row.
    """
    found = []
    for reference, target in REFERENCES:
        table, column = reference.split(".")
        keys = wh.table(table).groupBy(column).agg(F.count("*").alias("rows"))
        missing = keys.join(wh.table(target).select(column).distinct(), column, "left_anti")
        found.append(missing.select(F.lit(reference).alias("reference"), F.col(column).cast("string").alias("missing_key"), "rows"))
    return reduce(DataFrame.unionByName, found).orderBy("reference", "missing_key")


def _preference(columns: list[str]) -> list:
    """Fixed choice among rows sharing a key but differing elsewhere."""
    return [F.col(c).desc_nulls_last() for c in columns]


def clean_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per (coin_id, api_timestamp); rows without a timestamp excluded."""
    stamped = snapshots.filter(F.col("api_timestamp").isNotNull())
    return top_per_key(stamped, ["coin_id", "api_timestamp"], _preference(SNAPSHOT_COLUMNS[2:])).select(
        *SNAPSHOT_COLUMNS
    )


def snapshot_quarantine(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows set aside because their ``api_timestamp`` is NULL."""
    return snapshots.filter(F.col("api_timestamp").isNull())


def snapshot_dedup(wh: Warehouse) -> DataFrame:
    """The clean snapshot table: one row per coin and API timestamp."""
    return clean_snapshots(wh.coin_metrics)


def clean_bars(bars: DataFrame) -> DataFrame:
    """Exactly one bar per (coin_id, date_id); values are not repaired."""
    return top_per_key(bars, ["coin_id", "date_id"], _preference(BAR_COLUMNS[2:])).select(*BAR_COLUMNS)


def price_bar_dedup(wh: Warehouse) -> DataFrame:
    """The clean bar table: one bar per coin and day."""
    return clean_bars(wh.price_history)


# Reference SQL (DuckDB) for the jobs above.
DATE_KEY_CHECK_SQL = """
SELECT CAST(count(*) AS BIGINT) AS days, min(full_date) AS first_date,
  max(full_date) AS last_date,
  CAST(count(*) FILTER (WHERE date_id <> date_diff('day', DATE '1970-01-01', full_date)) AS BIGINT)
    AS mismatched,
  CAST(coalesce(date_diff('day', min(full_date), max(full_date)) + 1
    - count(DISTINCT full_date), 0) AS BIGINT) AS missing_days,
  CAST(count(*) - count(DISTINCT date_id) AS BIGINT) AS repeated_keys
FROM dim_dates
"""

COIN_MAPPING_CONFLICTS_SQL = """
WITH m AS (
  SELECT mp.coin_id, mp.currency_id, c.currency_id IS NOT NULL AS known
  FROM dim_coin_mapping mp
  LEFT JOIN (SELECT DISTINCT currency_id FROM dim_currencies) c ON c.currency_id = mp.currency_id
), g AS (
  SELECT coin_id,
    list_sort(list_distinct(list(currency_id))) AS currencies,
    list_sort(list_distinct(list(currency_id) FILTER (WHERE NOT known))) AS dangling,
    count(*) AS n_rows, min(currency_id) AS chosen
  FROM m GROUP BY coin_id
)
SELECT coin_id, currencies, coalesce(dangling, []) AS dangling,
  CAST(n_rows - len(currencies) AS BIGINT) AS repeated_rows, chosen
FROM g
WHERE len(currencies) > 1 OR len(coalesce(dangling, [])) > 0 OR n_rows - len(currencies) > 0
ORDER BY coin_id
"""

_SNAPSHOT_ORDER_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in SNAPSHOT_COLUMNS[2:])
_BAR_ORDER_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in BAR_COLUMNS[2:])

SNAPSHOT_DEDUP_SQL = f"""
SELECT {", ".join(SNAPSHOT_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY coin_id, api_timestamp
    ORDER BY {_SNAPSHOT_ORDER_SQL}) AS rn
  FROM fact_coin_metrics WHERE api_timestamp IS NOT NULL
) t WHERE rn = 1
"""

PRICE_BAR_DEDUP_SQL = f"""
SELECT {", ".join(BAR_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY coin_id, date_id ORDER BY {_BAR_ORDER_SQL}) AS rn
  FROM fact_price_history
) t WHERE rn = 1
"""


def merge_snapshots(
    spark, snapshots: DataFrame, table_dir: str, quarantine_dir: str
) -> DataFrame:
    """Upsert snapshots into the clean table keyed by (coin_id, api_timestamp).

    Rows without a timestamp are written to ``quarantine_dir`` (replaced each
    run). The table is partitioned by the snapshot's calendar day, a function
    of the key, so each merge rewrites only the days it touches.
    """
    snapshot_quarantine(snapshots).write.mode("overwrite").parquet(quarantine_dir)
    stamped = snapshots.filter(F.col("api_timestamp").isNotNull()).select(
        *SNAPSHOT_COLUMNS, F.to_date("api_timestamp").alias("snapshot_day")
    )
    merged = merge_by_key(
        spark, table_dir, stamped, ["coin_id", "api_timestamp"],
        _preference(SNAPSHOT_COLUMNS[2:]), "snapshot_day",
    )
    return merged.select(*SNAPSHOT_COLUMNS)


def merge_bars(spark, bars: DataFrame, table_dir: str) -> DataFrame:
    """Upsert daily bars into the clean table keyed by (coin_id, date_id).

    A day holds one bar per coin, so the table is partitioned by the month of
    the day key: partitions stay a useful size and a merge rewrites only the
    months it touches.
    """
    incoming = bars.select(*BAR_COLUMNS).withColumn(
        "bar_month", F.trunc(F.date_from_unix_date(F.col("date_id").cast("int")), "month")
    )
    merged = merge_by_key(
        spark, table_dir, incoming, ["coin_id", "date_id"],
        _preference(BAR_COLUMNS[2:]), "bar_month",
    )
    return merged.select(*BAR_COLUMNS)
