"""The command-line runner finds every job and runs one."""

from __future__ import annotations

from reelrank.__main__ import jobs, main


def test_jobs_are_discovered():
    found = jobs()
    for name in ("clean_ratings", "recommendation_page", "request_rates_stream", "train_and_recommend_cv"):
        assert name in found


def test_runs_a_job_into_parquet(spark, sf0001, scratch):
    out = f"{scratch}/cli_most_active_users"
    assert main(["most_active_users", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10
