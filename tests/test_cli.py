"""The command-line runner lists every job and writes a job's result."""

from __future__ import annotations

from hirelake.__main__ import available_jobs, main


def test_every_job_is_offered():
    names = set(available_jobs())
    assert {"salary_by_skill", "full_refresh", "week_backfill", "raw_load", "salary_estimate"} <= names
    assert not any(n.startswith("_") for n in names)


def test_runs_a_job_into_parquet(spark, sf001, tmp_path):
    out = str(tmp_path / "top")
    main(["skills_demand_top20", sf001, "--output", out])
    assert spark.read.parquet(out).count() == 20
