"""Plan shape: filters reach the Parquet scan, scans read only needed columns,
and no Python function runs in the hot path."""

from __future__ import annotations

import datetime as dt

from hirelake.operators import bronze as b
from hirelake.plans import jobs
from hirelake.sources.tables import RawTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_week_filter_is_pushed_to_the_scan(spark, sf001):
    df = b.extract_week(RawTables(spark, sf001)["postings"], "postings", dt.date(2024, 1, 1))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(original_listed_time), GreaterThanOrEqual(original_listed_time,1704067200000)" in plan


def test_week_assign_reads_two_columns(spark, sf001):
    plan = _plan(jobs.week_assign(spark, sf001))
    assert "ReadSchema: struct<job_id:bigint,original_listed_time:bigint>" in plan


def test_marts_run_without_python(spark, sf001):
    for df in (
        jobs.skills_demand_top20(spark, sf001),
        jobs.industry_salary_top10(spark, sf001),
        jobs.hiring_by_location_top10(spark, sf001),
        jobs.weekly_hiring_volume(spark, sf001),
    ):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_skills_lookup_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.skills_demand_top20(spark, sf001))
    assert "ReadSchema: struct<job_id:bigint,skill_abr:string>" in plan
    assert "TakeOrderedAndProject" in plan


FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "Window ")

LAZY_JOBS = (
    "silver_postings",
    "silver_salaries",
    "dim_job_skills",
    "dim_job_industries",
    "dim_company_industries",
    "skills_demand_top20",
    "industry_salary_top10",
    "hiring_by_location_top10",
    "salary_by_experience_level",
    "remote_share_by_week",
    "benefit_coverage",
    "weekly_hiring_volume",
    "company_latest_headcount",
    "load_first_per_key",
    "load_coerce_patch",
    "fk_orphans",
    "dedup_audit",
    "week_assign",
    "approx_jobs_by_location",
    "approx_median_salary_by_title",
    "approx_top_skills",
)


def test_no_cross_joins_windows_or_python(spark, sf001):
    for name in LAZY_JOBS:
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert not [f for f in FORBIDDEN if f in plan], name


def test_stored_marts_plan_without_cross_joins_or_windows(spark, sf001):
    from hirelake.operators import marts

    gold = jobs._gold_source(spark, sf001)
    for name in marts.MART_INPUTS:
        plan = _plan(marts.build_mart(name, gold))
        assert not [f for f in FORBIDDEN if f in plan], name


def _shuffled(plan: str) -> str:
    """The lines of a plan that tell what each exchange carries."""
    lines = plan.splitlines()
    return "\n".join(f"{a} {b}" for a, b in zip(lines, lines[1:]) if "Exchange" in a)


NARROW_JOBS = (
    "industry_salary_top10",
    "hiring_by_location_top10",
    "salary_by_experience_level",
    "postings_by_company_size",
    "benefit_coverage",
    "weekly_hiring_volume",
    "remote_share_by_week",
    "approx_jobs_by_location",
    "approx_median_salary_by_title",
    "hiring_by_headcount",
    "open_jobs_by_week",
    "title_families",
    "dedup_audit",
)


def test_descriptions_are_never_shuffled(spark, sf001):
    from hirelake.operators import marts

    plans = {name: _plan(getattr(jobs, name)(spark, sf001)) for name in NARROW_JOBS}
    for name in marts.MART_INPUTS:
        columns = marts.MART_POSTINGS_COLUMNS.get(name, ())
        plans[name] = _plan(marts.build_mart(name, jobs._gold_source(spark, sf001, *columns)))
    for name, plan in plans.items():
        assert "Exchange" in plan and "description" not in _shuffled(plan), name
    assert "description" in _shuffled(_plan(jobs.silver_postings(spark, sf001)))
