"""The command-line runner lists jobs and runs one against a warehouse folder."""

from __future__ import annotations

import uuid

from table_checks import data_dir
from tickerlake.__main__ import available_jobs, main
from tickerlake.session import output_path


def test_lists_jobs(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert "top_coins" in listed and "stream_news_upsert" in listed
    assert set(listed) == set(available_jobs())


def test_runs_a_job_into_a_folder(spark):
    out = output_path(spark, "cli-test", uuid.uuid4().hex)
    main(["gainers_1d", data_dir("sf0.01"), "--output", out, "--format", "json"])
    written = spark.read.json(out)
    assert written.count() == 5
    assert set(written.columns) == {"coin_id", "name", "symbol", "price", "percent_change"}
