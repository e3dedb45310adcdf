"""The command-line runner finds every job and runs one."""

from __future__ import annotations

import os

from homeledger.__main__ import available_jobs, main


def test_every_job_is_listed():
    jobs = available_jobs()
    for name in ("price_stats_by_bedrooms", "ingest_result_pages", "merge_listing_history", "stream_price_stats"):
        assert name in jobs
    assert len(jobs) >= 60


def test_runs_a_job(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "stats")
    assert main(["price_stats_by_bedrooms", sf0001, "--write", out]) == 0
    assert spark.read.parquet(out).count() > 0
