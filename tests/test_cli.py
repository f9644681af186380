"""The command-line runner lists jobs and writes a job's result."""

import os
import tempfile

from conftest import data_root
from ledgerlens.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "monthly_revenue" in listed and "write_cleaned_feed" not in listed
    assert len(available_jobs()) >= 90


def test_runs_a_job_into_parquet_and_csv(spark):
    out = tempfile.mkdtemp(prefix="cli-", dir="/tmp")
    data = os.path.join(data_root(), "sf0.001")
    assert main(["warehouse_sla", data, f"{out}/wh"]) == 0
    assert main(["channel_funnel", data, f"{out}/funnel", "--format", "csv"]) == 0
    assert spark.read.parquet(f"{out}/wh").count() == 6
    assert spark.read.option("header", True).csv(f"{out}/funnel").count() == 4
