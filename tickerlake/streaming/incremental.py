"""Structured Streaming jobs that keep serving tables up to date as rows arrive.

Every job reads its fact as a file stream, keeps progress in a checkpoint under
the shared folder, and writes each micro-batch with an idempotent keyed merge
(``operators.merge``): if a batch is replayed after a stop, merging the same
rows again leaves the table as it was, so results are exactly once.

Aggregates that must count every row however late it arrives (daily candles,
daily sentiment, daily market totals) are streaming aggregations without a
watermark, in update mode: the state store holds each key's running aggregate,
and every changed key is upserted with the batch number as its version, the
newest version winning. For long-running deployments the RocksDB state store
provider is the right choice for this state.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from tickerlake.functions.expressions import round_half_up, sentiment_label, sentiment_score
from tickerlake.operators.growth import usd_only
from tickerlake.operators.merge import key_bucket, key_range, merge_by_key, stored_rows
from tickerlake.operators.textmatch import pattern_mentions
from tickerlake.plans.news import NEWS_COLUMNS, latest_delivery_first
from tickerlake.sources import storage
from tickerlake.sources.schemas import TABLE_SCHEMAS

SNAPSHOT_COLUMNS = TABLE_SCHEMAS["fact_coin_metrics"].fieldNames()

# Files taken into one micro-batch, so a large backlog is worked off in
# bounded batches rather than one huge one.
MAX_FILES_PER_BATCH = 1000


def table_stream(
    spark: SparkSession, path: str, table: str, max_files: int | None = None
) -> DataFrame:
    """A file stream over one table, read with its declared schema.

    ``path`` is the table's folder, or a single Parquet file (then its folder is
    watched for that file name). At most ``max_files`` new files form a batch
    (``MAX_FILES_PER_BATCH`` by default).
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "maxFilesPerTrigger", max_files or MAX_FILES_PER_BATCH
    )
    if storage.is_file(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _persisted(write_batch: Callable[[DataFrame, int], None]):
    """Run a batch writer on a persisted micro-batch.

    The writers act on a batch more than once (partitions touched, range
    boundaries, the write itself); persisting keeps the source read and any
    stateful step to one execution per batch. Batches are bounded by
    ``MAX_FILES_PER_BATCH``, so the persisted data is too.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(batch, batch_id)
        finally:
            batch.unpersist()

    return write


def run_until_caught_up(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    output_mode: str = "append",
) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint_dir``."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(_persisted(write_batch))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stored_as(spark: SparkSession, table_dir: str, ddl: str) -> DataFrame:
    """The merged table read with its declared columns; empty when no batch has written yet."""
    return stored_rows(spark, table_dir, _parse_datatype_string(ddl))


def versioned_upsert(spark, table_dir: str, keys: list[str], day_col: str):
    """A batch writer that upserts daily aggregates, the newest batch's row winning.

    Daily tables hold one row per key and day, so they are partitioned by
    month: a late row rewrites one small month partition.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_by_key(
            spark,
            table_dir,
            batch.withColumn("_version", F.lit(batch_id).cast("bigint")).withColumn(
                "month", F.trunc(F.col(day_col), "month")
            ),
            keys,
            [F.col("_version").desc()],
            "month",
        )

    return write


def latest_snapshot_stream(
    spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Each coin's newest snapshot (largest ``api_timestamp``), kept current from a stream."""
    stream = table_stream(spark, source, "fact_coin_metrics").filter(
        F.col("api_timestamp").isNotNull()
    )
    preference = [F.col("api_timestamp").desc()] + [
        F.col(c).desc_nulls_last() for c in SNAPSHOT_COLUMNS if c not in ("coin_id", "api_timestamp")
    ]

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_by_key(
            spark, table_dir, batch.withColumn("coin_bucket", key_bucket(["coin_id"])),
            ["coin_id"], preference, "coin_bucket",
        )

    run_until_caught_up(stream, write, checkpoint_dir)
    ddl = TABLE_SCHEMAS["fact_coin_metrics"].simpleString()
    return stored_as(spark, table_dir, ddl).select(*SNAPSHOT_COLUMNS)


def snapshot_candles_stream(
    spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Daily price candles per coin from the snapshot stream; late snapshots update their day."""
    stream = table_stream(spark, source, "fact_coin_metrics").filter(
        F.col("api_timestamp").isNotNull() & F.col("price_usd").isNotNull()
    )
    candles = stream.groupBy("coin_id", F.to_date("api_timestamp").alias("day")).agg(
        F.min_by("price_usd", "api_timestamp").alias("open"),
        F.max("price_usd").alias("high"),
        F.min("price_usd").alias("low"),
        F.max_by("price_usd", "api_timestamp").alias("close"),
        F.count(F.lit(1)).alias("snapshots"),
    )
    run_until_caught_up(
        candles,
        versioned_upsert(spark, table_dir, ["coin_id", "day"], "day"),
        checkpoint_dir,
        output_mode="update",
    )
    ddl = (
        "coin_id string, day date, open double, high double, low double, close double, "
        "snapshots bigint"
    )
    return stored_as(spark, table_dir, ddl).select(
        "coin_id", "day", "open", "high", "low", "close", "snapshots"
    )


def news_upsert_stream(
    spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str
) -> DataFrame:
    """One current row per article (latest delivery wins), kept current from the news stream."""
    stream = table_stream(spark, source, "fact_news")

    def write(batch: DataFrame, batch_id: int) -> None:
        incoming = batch.select(*NEWS_COLUMNS, "ingested_at").withColumn(
            "id_range", key_range("news_id")
        )
        merge_by_key(
            spark, table_dir, incoming, ["news_id"], latest_delivery_first(), "id_range"
        )

    run_until_caught_up(stream, write, checkpoint_dir)
    ddl = TABLE_SCHEMAS["fact_news"].simpleString()
    return stored_as(spark, table_dir, ddl).select(*NEWS_COLUMNS, "ingested_at")


def news_sentiment_daily_stream(
    spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Daily article count, mean label score and label, updated as articles stream in."""
    stream = table_stream(spark, source, "fact_news").filter(
        F.col("published_on").isNotNull()
    )
    daily = stream.groupBy(F.to_date("published_on").alias("date")).agg(
        F.count(F.lit(1)).alias("articles"),
        F.sum(sentiment_score(F.col("sentiment"))).alias("score_sum"),
    )
    run_until_caught_up(
        daily,
        versioned_upsert(spark, table_dir, ["date"], "date"),
        checkpoint_dir,
        output_mode="update",
    )
    stored = stored_as(spark, table_dir, "date date, articles bigint, score_sum bigint")
    mean = F.col("score_sum") / F.col("articles")
    return stored.select(
        "date",
        F.col("articles").cast("bigint").alias("articles"),
        round_half_up(mean, 4).alias("average_sentiment_score"),
        sentiment_label(mean).alias("market_sentiment_label"),
    )


def news_mentions_stream(
    spark: SparkSession,
    source: str,
    coins: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
) -> DataFrame:
    """(coin, article) mention pairs, matched per arriving batch against a static coin list.

    Flags from several deliveries of an article are OR-ed, so a replayed batch
    or a repeated delivery never adds a row.
    """
    stream = table_stream(spark, source, "fact_news").select("news_id", "title", "keywords")

    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy("coin_id", "news_id").agg(
            F.max("in_title").alias("in_title"),
            F.max("in_keywords").alias("in_keywords"),
            F.max("id_range").alias("id_range"),
        )

    def write(batch: DataFrame, batch_id: int) -> None:
        pairs = pattern_mentions(batch, ["title", "keywords"], known)
        found = pairs.groupBy("coin_id", "news_id").agg(
            F.max("title_match").alias("in_title"),
            F.max("keywords_match").alias("in_keywords"),
        ).withColumn("id_range", key_range("news_id"))
        merge_by_key(spark, table_dir, found, ["coin_id", "news_id"], None, "id_range", fold)

    # The coin list is read once for all batches of a run.
    known = coins.persist()
    try:
        run_until_caught_up(stream, write, checkpoint_dir)
    finally:
        known.unpersist()
    ddl = "coin_id string, news_id bigint, in_title boolean, in_keywords boolean"
    return stored_as(spark, table_dir, ddl).select("coin_id", "news_id", "in_title", "in_keywords")


def market_daily_totals_stream(
    spark: SparkSession,
    cap_source: str,
    volume_source: str,
    market_global: DataFrame,
    dates: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
) -> DataFrame:
    """Daily USD market cap and volume totals, updated as detail rows stream in.

    The stream keeps totals per snapshot. They meet the headers and the calendar
    when the daily totals are read, so a header may arrive after its details.
    """
    headers = market_global.select("market_id", "date_id").join(
        F.broadcast(dates.select("date_id", "full_date")), "date_id"
    ).select("market_id", "full_date")
    cap = table_stream(spark, cap_source, "fact_market_cap").select(
        "market_id",
        F.when(usd_only(F.col("currency_id")), F.col("value")).alias("cap_usd"),
        F.lit(None).cast("double").alias("volume_usd"),
    )
    volume = table_stream(spark, volume_source, "fact_market_volume").select(
        "market_id",
        F.lit(None).cast("double").alias("cap_usd"),
        F.when(usd_only(F.col("currency_id")), F.col("volume")).alias("volume_usd"),
    )
    per_snapshot = cap.unionByName(volume).groupBy("market_id").agg(
        F.sum("cap_usd").alias("cap_usd"), F.sum("volume_usd").alias("volume_usd")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_by_key(
            spark, table_dir,
            batch.withColumn("_version", F.lit(batch_id).cast("bigint")).withColumn("id_range", key_range("market_id")),
            ["market_id"], [F.col("_version").desc()], "id_range",
        )

    run_until_caught_up(per_snapshot, write, checkpoint_dir, output_mode="update")
    stored = stored_as(spark, table_dir, "market_id bigint, cap_usd double, volume_usd double")
    totals = stored.join(headers, "market_id").groupBy("full_date").agg(
        F.sum("cap_usd").alias("total_cap_usd"), F.sum("volume_usd").alias("total_volume_usd")
    )
    counts = headers.groupBy("full_date").agg(F.countDistinct("market_id").alias("snapshots"))
    return totals.join(counts, "full_date", "left").select(
        "full_date", "total_cap_usd", "total_volume_usd", F.col("snapshots").cast("bigint").alias("snapshots")
    )


# Reference SQL (DuckDB) for the final state of the streams above.
LATEST_SNAPSHOT_SQL = """
SELECT coin_id, date_id, api_timestamp, price_usd, percent_change_24h, percent_change_7d,
  market_cap_usd, volume24, csupply, tsupply, msupply
FROM (
  SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY api_timestamp DESC,
    date_id DESC NULLS LAST, price_usd DESC NULLS LAST, percent_change_24h DESC NULLS LAST,
    percent_change_7d DESC NULLS LAST, market_cap_usd DESC NULLS LAST,
    volume24 DESC NULLS LAST, csupply DESC NULLS LAST, tsupply DESC NULLS LAST,
    msupply DESC NULLS LAST) AS rn
  FROM fact_coin_metrics WHERE api_timestamp IS NOT NULL
) t WHERE rn = 1
"""

SNAPSHOT_CANDLES_SQL = """
SELECT coin_id, CAST(api_timestamp AS DATE) AS day,
  arg_min(price_usd, api_timestamp) AS open, max(price_usd) AS high,
  min(price_usd) AS low, arg_max(price_usd, api_timestamp) AS close,
  CAST(count(*) AS BIGINT) AS snapshots
FROM fact_coin_metrics
WHERE api_timestamp IS NOT NULL AND price_usd IS NOT NULL
GROUP BY coin_id, CAST(api_timestamp AS DATE)
"""
