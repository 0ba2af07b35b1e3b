"""In-memory sources and single-row reads.

Small inputs that arrive as Python records (a chart request, a batch of
holdings typed by a user) become DataFrames with a declared schema, so they
enter the same plans as the warehouse tables. Only bounded inputs belong here;
anything that grows with the data is read from storage.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType


def frame_from_records(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """A DataFrame from dict records; keys missing from a record become NULL."""
    names = schema.fieldNames()
    rows = [tuple(record.get(name) for name in names) for record in records]
    return spark.createDataFrame(rows, schema)


def single_row(df: DataFrame) -> Row | None:
    """The first row of a result, or None when it is empty (one-row lookups)."""
    rows = df.limit(1).collect()
    return rows[0] if rows else None
