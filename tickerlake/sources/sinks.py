"""Publishing results as JSON records of their response schema.

A published folder is replaced on every run (never appended to). Rows whose
required fields are NULL are still published, and are also written to a
separate report so they can be fixed at the source.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


# Keeps the microseconds, which the default format cuts off.
TIMESTAMPS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def required_fields(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if not f.nullable]


def relaxed(schema: StructType) -> StructType:
    """The same schema with every field nullable (records may carry NULLs)."""
    return StructType([StructField(f.name, f.dataType, True) for f in schema.fields])


def shape(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``schema`` in its order and types; extra columns are dropped."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _broken(schema: StructType):
    broken = F.lit(False)
    for c in required_fields(schema):
        broken = broken | F.col(c).isNull()
    return broken


def schema_violations(df: DataFrame, schema: StructType) -> DataFrame:
    """Rows with a NULL in a required field, with the offending field names."""
    required = required_fields(schema)
    names = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    return df.filter(_broken(schema)).withColumn("violations", names)


def publish_records(
    spark: SparkSession,
    df: DataFrame,
    schema: StructType,
    path: str,
    partition_by: str | None = None,
) -> int:
    """Write ``df`` shaped to ``schema`` as JSON records at ``path``; return rows written.

    NULL fields are written explicitly. Rows and required-field violations are
    counted as they are written (observed metrics), so the result is computed
    once; only when violations exist are they read back from the published
    records into ``<path>_violations``. That report is replaced on every run.
    """
    writer = shape(df, schema)
    if partition_by:
        writer = writer.repartition(partition_by)
    stats = Observation(f"published_{os.path.basename(path)}")
    writer = writer.observe(
        stats,
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(_broken(schema), 1)).alias("violations"),
    )
    out = writer.write.mode("overwrite").option("ignoreNullFields", "false").options(**TIMESTAMPS)
    if partition_by:
        out = out.partitionBy(partition_by)
    out.json(path)
    counts = stats.get
    if counts["violations"]:
        published = spark.read.schema(relaxed(schema)).options(**TIMESTAMPS).json(path)
    else:
        published = spark.createDataFrame([], relaxed(schema))
    report = schema_violations(published, schema)
    report.write.mode("overwrite").options(**TIMESTAMPS).json(path + "_violations")
    return int(counts["rows"])
