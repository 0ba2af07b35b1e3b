"""Copy warehouse tables from the source database into Parquet folders.

The database is read over JDBC in parallel ranges of ``date_id`` or, where a
table has none, of its numeric id (one query per range, each run by its own
task); only the dimensions without either are read in one query. Facts carrying ``date_id`` are
written partitioned by it so later jobs prune whole days; the calendar keeps
one file (partitioning it by its own key would make one folder per row). Rows are copied unchanged, NULL
``date_id`` included (Spark's partitioned JDBC read adds them to the first
range, and the Parquet writer puts them in the default partition).
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tickerlake.sources.schemas import TABLE_SCHEMAS
from tickerlake.sources.warehouse import Warehouse

EXPORT_TABLES = (
    "dim_dates", "dim_currencies", "dim_coin_mapping", "fact_coin_metrics",
    "fact_price_history", "fact_market_global", "fact_market_cap", "fact_market_volume",
    "fact_news", "portfolio",
)

EXPORT_REPORT = StructType([
    StructField("table_name", StringType(), False),
    StructField("rows_read", LongType(), False),
    StructField("rows_written", LongType(), False),
])

# Rows per written file, so one hot day is split over several files.
MAX_RECORDS_PER_FILE = 5_000_000


# Columns by which tables are read in parallel, the first that a table has.
SPLIT_COLUMNS = ("date_id", "market_id", "news_id", "id")

# Tables copied at the same time.
PARALLEL_COPIES = 4


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    num_partitions: int = 64,
) -> DataFrame:
    """Read one warehouse table over JDBC with its declared column types.

    Tables with a column of ``SPLIT_COLUMNS`` are split into ``num_partitions`` ranges between the
    column's minimum and maximum, fetched first with one small query.
    """
    schema = TABLE_SCHEMAS[table]
    custom = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)
    options = dict(properties)
    options["customSchema"] = custom
    column = next((c for c in SPLIT_COLUMNS if c in schema.fieldNames()), None)
    if column is None:
        return spark.read.jdbc(url, table, properties=options)
    bounds = spark.read.jdbc(
        url,
        f"(SELECT min({column}) AS lo, max({column}) AS hi FROM {table}) bounds",
        properties=dict(properties),
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=options)
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=num_partitions,
        properties=options,
    )


def write_table(
    df: DataFrame, path: str, partition_col: str | None, cluster: bool = True
) -> int:
    """Write one table as Parquet, replacing any previous copy; return the rows read.

    Rows are counted as they flow into the writer (an observed metric), so the
    source is read once. With ``cluster`` the rows are first range-partitioned
    on the day so each task writes a few day folders; a source already read in
    day ranges (the JDBC reader) is clustered and skips that shuffle.
    """
    writer = df
    if partition_col and cluster:
        # Cluster rows of a day into the same tasks (range on day, then a row
        # hash so a very large day is split over several tasks).
        writer = writer.repartitionByRange(
            partition_col, F.xxhash64(*[F.col(c) for c in df.columns])
        )
    # Observed after the exchange, so the range-boundary sampling pass is not counted.
    seen = Observation(f"rows_read_{os.path.basename(path)}")
    writer = writer.observe(seen, F.count(F.lit(1)).alias("rows"))
    out = writer.write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if partition_col:
        out = out.partitionBy(partition_col)
    out.parquet(path)
    return int(seen.get["rows"])


def export_tables(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    out_dir: str,
    clustered: bool = False,
) -> DataFrame:
    """Write each source table under ``out_dir/<table>``; report rows read and written.

    ``clustered`` says the sources arrive grouped by day already (read in day
    ranges), so no re-partitioning is needed before the partitioned write.
    """

    def copy(item: tuple[str, DataFrame]) -> tuple[str, int, int]:
        name, df = item
        partition_col = "date_id" if name.startswith("fact_") and "date_id" in df.columns else None
        path = os.path.join(out_dir, name)
        rows_read = write_table(df, path, partition_col, cluster=not clustered)
        return name, rows_read, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=PARALLEL_COPIES) as pool:
        return spark.createDataFrame(list(pool.map(copy, sources.items())), EXPORT_REPORT)


def export_warehouse(wh: Warehouse, out_dir: str, tables=EXPORT_TABLES) -> DataFrame:
    """Copy the warehouse tables (read with declared schemas) into ``out_dir``."""
    return export_tables(wh.spark, {name: wh.table(name) for name in tables}, out_dir)


def export_from_database(
    spark: SparkSession,
    url: str,
    properties: Mapping[str, str],
    out_dir: str,
    tables=EXPORT_TABLES,
    num_partitions: int = 64,
) -> DataFrame:
    """Copy the warehouse tables from a JDBC database into ``out_dir``.

    Facts are read in ``num_partitions`` parallel ranges, those with ``date_id``
    in ranges of days, so their rows reach the writer grouped by day and are
    written without another shuffle.
    """
    sources = {
        name: read_jdbc_table(spark, url, name, properties, num_partitions) for name in tables
    }
    return export_tables(spark, sources, out_dir, clustered=True)


def exported_warehouse(spark: SparkSession, out_dir: str) -> Warehouse:
    """A ``Warehouse`` over an export: one folder per table, facts partitioned by day."""
    return Warehouse(spark, out_dir, layout="{name}")
