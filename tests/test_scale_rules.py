"""Results hold at any size: text matches over many patterns, filters that reach the scan."""

from __future__ import annotations

import datetime as dt
import os
import re
import uuid

import pytest

from table_checks import data_dir
from tickerlake import jobs
from tickerlake.plans import refresh
from tickerlake.session import output_path
from tickerlake.sources.export import export_warehouse, exported_warehouse
from tickerlake.sources.sinks import TIMESTAMPS, publish_records
from tickerlake.sources.schemas import RESPONSE_SCHEMAS
from tickerlake.sources.warehouse import Warehouse


@pytest.fixture()
def folder(spark):
    return output_path(spark, "scale", uuid.uuid4().hex)


def pushed(df):
    """The filters that reach the scans."""
    df.collect()
    return " ".join(re.findall(r"PushedFilters: \[[^\]]*\]|DataFilters: \[[^\]]*\]", df._jdf.queryExecution().toString()))


@pytest.mark.parametrize(
    "job, column, comparison",
    [
        (jobs.market_sentiment, "published_on", ">="),
        (jobs.sparklines, "date_id", ">="),
        (jobs.gainers_30d, "date_id", "="),
    ],
)
def test_bounds_reach_the_scan(spark, job, column, comparison):
    assert re.search(rf"\({column}#\d+L? {comparison} ", pushed(job(spark, data_dir("sf0.01"))))


def test_publishing_from_an_export_and_from_the_tables_read(spark, folder):
    wh = Warehouse(spark, data_dir("sf0.001"))
    export_warehouse(wh, f"{folder}/export")
    copy = exported_warehouse(spark, f"{folder}/export")
    first = {r.output: r["rows"] for r in refresh.dashboard_refresh(copy, f"{folder}/a").collect()}
    assert first == {r.output: r["rows"] for r in refresh.dashboard_refresh(wh, f"{folder}/b").collect()}
    for name in refresh.PRICE_TABLES:
        wh.table(name).write.parquet(f"{folder}/prices/{name}.parquet")
    few = Warehouse(spark, f"{folder}/prices")
    report = refresh.candles_by_granularity(few, f"{folder}/candles", None).collect()
    stored = refresh.publish_candles(few, f"{folder}/candles", None)
    assert sum(r["rows"] for r in report) == stored.count() > 0
    assert stored.exceptAll(refresh.prices.candles_all_granularities(wh, None).select(*stored.columns)).count() == 0


def test_published_timestamps_keep_microseconds(spark, folder):
    at = dt.datetime(2024, 5, 6, 7, 8, 9, 123456)
    schema = RESPONSE_SCHEMAS["news_item"]
    item = spark.createDataFrame([(1, "t", at, "u", None, None, None, None)], schema)
    publish_records(spark, item, schema, f"{folder}/news")
    assert spark.read.schema(schema).options(**TIMESTAMPS).json(f"{folder}/news").first().published_on == at
    assert os.path.exists(f"{folder.removeprefix('file:')}/news_violations")
