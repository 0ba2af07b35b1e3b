"""tickerlake: crypto-market analytics as Spark DataFrame jobs.

The package turns a market warehouse (coin snapshots, daily price bars, global
market snapshots with per-currency totals, a news feed and user holdings) into
dashboard and coin-page results: rankings, gainers, market growth, sentiment,
valuation metrics, OHLCV candles, sparklines and news search.

Layout:

- ``sources``: declared table schemas, the warehouse loader, JDBC and Parquet
  export, and the record writers that publish results.
- ``functions``: Column-expression helpers (percent change, exact rounding,
  sentiment scoring, labels, pattern matching).
- ``operators``: domain-free DataFrame building blocks (latest row per key,
  OHLCV resampling, observed-day growth, versioned upserts, substring joins).
- ``plans``: the user-level jobs, one function per result, taking a
  ``Warehouse`` and returning a lazy DataFrame.
- ``streaming``: Structured Streaming versions of the incremental jobs.
- ``jobs``: every job as a ``(spark, warehouse_dir)`` callable.
"""

__all__ = ["__version__"]

__version__ = "0.2.0"
