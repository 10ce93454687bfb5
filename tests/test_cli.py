"""The command-line runner writes a job's result as a table."""

from __future__ import annotations

import pytest

from eventlens import cli
from eventlens.session import scratch_path


def test_every_job_name_resolves():
    assert callable(cli.find_job("hot_items")) and callable(cli.find_job("payments.match_once"))
    with pytest.raises(SystemExit):
        cli.find_job("no_such_job")


def test_runs_a_job(spark, sf0001):
    out = scratch_path(spark, "cli-test")
    assert cli.main(["page_views_hourly", sf0001, out]) == 0
    assert spark.read.parquet(out).count() > 0
