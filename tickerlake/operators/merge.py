"""Keyed upsert into a partitioned Parquet table.

``merge_by_key`` keeps one row per key: the incoming rows and the stored rows of
the partitions they touch are combined, reduced to one row per key by a fixed
preference order, and written back with dynamic partition overwrite, so only
touched partitions are rewritten. The partition column must be a function of
the key (a day for a (coin, timestamp) key, a hash bucket for an article id),
so a key never lives in two partitions.

Because the preference is a total order, merging the same rows again produces
the same partitions. The merged rows are first written to a staging folder next
to the table and then moved in; overwriting a partition removes it before the
new one is in place. A run that stops in between leaves its staging folder, and
the next merge moves those rows in before it does anything else, so no stored
row is lost.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlake.operators.ranking import top_per_key
from tickerlake.sources import storage

# Hash buckets for tables keyed by an id with no natural partition column.
DEFAULT_BUCKETS = 64
# Ids in one partition of a table keyed by a growing number.
IDS_PER_RANGE = 1_000_000


def key_bucket(keys: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> Column:
    """A stable bucket number in [0, buckets) computed from the key columns."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def key_range(key: str, size: int = IDS_PER_RANGE) -> Column:
    """The range a growing numeric id falls in; new ids touch the last ranges only."""
    return F.floor(F.col(key) / size).cast("long")


def _touched_filter(values: list) -> Column | None:
    present = [v for v in values if v is not None]
    condition = None
    if present:
        condition = F.col("_part").isin(present)
    if len(present) < len(values):
        null_part = F.col("_part").isNull()
        condition = null_part if condition is None else condition | null_part
    return condition


def merge_by_key(
    spark: SparkSession,
    table_dir: str,
    incoming: DataFrame,
    keys: Sequence[str],
    preference: Sequence[Column] | None,
    partition_col: str,
    combine: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Upsert ``incoming`` into the table at ``table_dir``; return the table as stored.

    ``incoming`` must carry ``partition_col``. Rows already stored win or lose
    against incoming ones purely by ``preference`` (first row kept). Instead of
    a preference, ``combine`` may fold all rows of a key into one (it must be
    idempotent, e.g. a max of flags, so merging the same rows twice is harmless).
    """
    columns = incoming.columns
    finish_interrupted(spark, table_dir, incoming.schema, partition_col, keys)
    touched = [
        r[0] for r in incoming.select(partition_col).distinct().collect()
    ]
    stored = stored_rows(spark, table_dir, incoming.schema)
    if not touched:
        return stored
    in_touched = stored.withColumn("_part", F.col(partition_col)).filter(_touched_filter(touched))
    combined = in_touched.select(*columns).unionByName(incoming)
    if combine is not None:
        merged = combine(combined).select(*columns)
    else:
        merged = top_per_key(combined, list(keys), list(preference))
    staging = f"{_staging_root(table_dir)}/{time.time_ns():020d}-{uuid.uuid4().hex}"
    merged.write.parquet(staging)
    _move_in(spark, staging, table_dir, incoming.schema, partition_col, keys)
    storage.remove_own(spark, staging)
    return stored_rows(spark, table_dir, incoming.schema)


def stored_rows(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """The table read with its declared schema; empty when nothing has been stored yet."""
    if not storage.exists(spark, table_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table_dir).select(*schema.fieldNames())


def finish_interrupted(
    spark: SparkSession, table_dir: str, schema: StructType, partition_col: str, keys: Sequence[str]
) -> None:
    """Move in what earlier runs staged completely but may not have moved in completely."""
    for staging in storage.subfolders(spark, _staging_root(table_dir)):
        if storage.is_committed_table(spark, staging) and not storage.exists(spark, f"{staging}/{_MOVED_IN}"):
            _move_in(spark, staging, table_dir, schema, partition_col, keys)


_MOVED_IN = "_MOVED_IN"


def _staging_root(table_dir: str) -> str:
    return table_dir.rstrip("/") + "_staging"


def _move_in(spark, staging: str, table_dir: str, schema, partition_col: str, keys) -> None:
    """Replace the table's partitions by the staged ones.

    Range-partitioned on (partition, key): each task writes a few neighbouring
    partitions, and a very large partition is split across tasks instead of
    landing in one.
    """
    (
        spark.read.schema(schema).parquet(staging)
        .repartitionByRange(partition_col, *keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(table_dir)
    )
    storage.create_marker(spark, f"{staging}/{_MOVED_IN}")


def append_new_keys(
    spark: SparkSession,
    table_dir: str,
    incoming: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Append rows whose key the table lacks; stored rows are never rewritten.

    Rows are checked against the stored ones, so a rerun of the same batch, also
    of one that stopped half-way, adds just what is missing.
    """
    stored = stored_rows(spark, table_dir, incoming.schema)
    staging = storage.staging_path(spark, "append")
    try:
        incoming.join(stored.select(*keys), list(keys), "left_anti").select(*incoming.columns).write.parquet(staging)
        spark.read.schema(incoming.schema).parquet(staging).write.mode("append").parquet(table_dir)
    finally:
        storage.remove_own(spark, staging)
    return stored_rows(spark, table_dir, incoming.schema)
