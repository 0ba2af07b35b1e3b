"""Helpers of the tests: data folders, DuckDB results, comparison of tables."""

from __future__ import annotations

import os


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


TABLES = (
    "dim_dates", "dim_currencies", "dim_coin_mapping", "fact_coin_metrics",
    "fact_price_history", "fact_market_global", "fact_market_cap", "fact_market_volume",
    "fact_news", "portfolio", "portfolio_inserts",
)


def duckdb_result(folder: str, sql: str):
    """Run reference SQL in DuckDB over the folder's tables, registered under their names."""
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def _normalise(value):
    import math

    import numpy as np
    import pandas as pd

    import datetime as dt

    if value is None or value is np.ma.masked:
        return None
    if isinstance(value, np.ma.MaskedArray):
        return tuple(None if m else _normalise(v) for v, m in zip(value.data, np.ma.getmaskarray(value)))
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_normalise(v) for v in value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return dt.datetime(value.year, value.month, value.day).isoformat()
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (float, np.floating)):
        # Twelve significant digits: sums of doubles may differ in the last
        # bits with the order rows are added in.
        return float(f"{float(value):.12g}")
    if isinstance(value, (pd.Timestamp,)):
        return value.to_pydatetime().replace(tzinfo=None).isoformat()
    if hasattr(value, "isoformat"):
        return value.isoformat()
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.bool_,)):
        return bool(value)
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value


def rows_of(pdf) -> list[tuple]:
    rows = [tuple(_normalise(v) for v in row) for row in pdf.itertuples(index=False)]
    return sorted(rows, key=repr)


def assert_same_rows(spark_df, expected_pdf, ordered: bool = False):
    """Spark result equals the expected rows: same columns, same multiset (or sequence)."""
    got_pdf = spark_df.toPandas()
    assert list(got_pdf.columns) == list(expected_pdf.columns)
    got = [tuple(_normalise(v) for v in r) for r in got_pdf.itertuples(index=False)]
    want = [tuple(_normalise(v) for v in r) for r in expected_pdf.itertuples(index=False)]
    if not ordered:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row differs:\n got  {g}\n want {w}"


def _coarse(value):
    if isinstance(value, float):
        return float(f"{value:.6g}")
    if isinstance(value, tuple):
        return tuple(_coarse(v) for v in value)
    return value


def _close(a, b) -> bool:
    import math

    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_rows_close(got_pdf, want_pdf):
    """Same rows up to a relative 1e-9 on doubles (sums may add in another order)."""
    got = sorted(rows_of(got_pdf), key=lambda r: repr(_coarse(r)))
    want = sorted(rows_of(want_pdf), key=lambda r: repr(_coarse(r)))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert _close(g, w), f"row differs:\n got  {g}\n want {w}"
