"""The warehouse bundle: every table as a DataFrame read with its declared schema.

A ``Warehouse`` points at a folder that holds one Parquet file or folder per
table. Tables are read lazily with their declared schema, so a job only scans
the tables and columns its plan needs (Catalyst prunes the rest), and filters
on ``date_id`` reach the scan as pushed filters or partition pruning when the
facts are stored partitioned by day (see ``sources.export``).
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tickerlake.sources import storage
from tickerlake.sources.schemas import TABLE_SCHEMAS


class Warehouse:
    """Lazy access to the warehouse tables.

    ``layout`` maps a table name to its location below ``root``; the default
    ``"{name}.parquet"`` matches one file or folder per table. Pass
    ``tables`` to supply some tables as ready DataFrames (for tests, streams or
    tables read from another source).
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        layout: str = "{name}.parquet",
        tables: Mapping[str, DataFrame] | None = None,
        catalog: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.layout = layout
        self.catalog = catalog
        self._tables = dict(tables or {})
        self.supplied = frozenset(self._tables)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str | None = None) -> "Warehouse":
        """Tables registered in the session catalog (``database.table``, or bare names).

        Columns are selected and cast to the declared schema, so jobs see the
        same types whatever the catalog stores.
        """
        return cls(spark, catalog=database or "")

    def path(self, name: str) -> str:
        if self.root is None:
            raise KeyError(f"table {name} was not supplied and the warehouse has no root")
        return os.path.join(self.root, self.layout.format(name=name))

    def table(self, name: str) -> DataFrame:
        """The table read with its declared schema."""
        if name not in self._tables and self.catalog is not None:
            qualified = f"{self.catalog}.{name}" if self.catalog else name
            stored = self.spark.table(qualified)
            schema = TABLE_SCHEMAS.get(name)
            if schema is not None:
                stored = stored.select(
                    *[stored[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]
                )
            self._tables[name] = stored
        if name not in self._tables:
            reader = self.spark.read
            if name in TABLE_SCHEMAS:
                reader = reader.schema(TABLE_SCHEMAS[name])
            self._tables[name] = reader.parquet(self.path(name))
        return self._tables[name]

    def stored(self, name: str) -> DataFrame:
        """The table read with the schema stored in its files (no declared schema).

        Columns kept in folder names have no stored type and take the declared one.
        """
        stored = self.spark.read.parquet(self.path(name))
        folders = {os.path.basename(f).partition("=")[0] for f in storage.subfolders(self.spark, self.path(name)) if "=" in f}
        declared = {f.name: f.dataType for f in TABLE_SCHEMAS[name].fields}
        return stored.select(
            *(stored[c].cast(declared[c]).alias(c) if c in folders & declared.keys() else stored[c] for c in stored.columns)
        )

    def with_tables(self, **tables: DataFrame) -> "Warehouse":
        """A copy of this warehouse with some tables replaced."""
        merged = dict(self._tables)
        merged.update(tables)
        return Warehouse(self.spark, self.root, self.layout, merged)

    # Short names used by the plans.
    @property
    def dates(self) -> DataFrame:
        return self.table("dim_dates")

    @property
    def currencies(self) -> DataFrame:
        return self.table("dim_currencies")

    @property
    def coin_mapping(self) -> DataFrame:
        return self.table("dim_coin_mapping")

    @property
    def coin_metrics(self) -> DataFrame:
        return self.table("fact_coin_metrics")

    @property
    def price_history(self) -> DataFrame:
        return self.table("fact_price_history")

    @property
    def market_global(self) -> DataFrame:
        return self.table("fact_market_global")

    @property
    def market_cap(self) -> DataFrame:
        return self.table("fact_market_cap")

    @property
    def market_volume(self) -> DataFrame:
        return self.table("fact_market_volume")

    @property
    def news(self) -> DataFrame:
        return self.table("fact_news")

    @property
    def portfolio(self) -> DataFrame:
        return self.table("portfolio")

    @property
    def portfolio_inserts(self) -> DataFrame:
        return self.table("portfolio_inserts")
