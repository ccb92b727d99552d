"""The command line lists every job and runs one into an output folder."""

from __future__ import annotations

from farelake import cli


def test_lists_the_jobs():
    names = cli.job_names()
    assert "airport_monthly_cumulative_income" in names
    assert "stream_fleet_usage" in names
    assert "cleaned" not in names and "raw_itineraries" not in names
    assert len(names) >= 61


def test_runs_a_job_into_a_folder(spark, sf001, tmp_folder):
    out = f"{tmp_folder}/out"
    assert cli.main(["airport_non_stop_rank", sf001, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
