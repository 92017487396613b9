"""Spark jobs against independent DuckDB statements of the same results,
over the sf0.01 tables and over the small tables with nulls and repeats."""

from __future__ import annotations

import pytest
from reference import assert_same_rows

from hirelake.operators import analysis, bronze, gold, demand, hiring, ingest, marts, silver
from hirelake.plans import jobs, layers

CASES = {
    **{name: (getattr(jobs, name), sql) for name, sql in silver.SILVER_SQL.items()},
    **{name: (getattr(jobs, name), sql) for name, sql in gold.GOLD_SQL.items()},
    **{name: (getattr(jobs, name), sql) for name, sql in marts.MART_SQL.items()},
    "skills_demand_top20": (jobs.skills_demand_top20, marts.SKILLS_DEMAND_TOP20_SQL),
    "industry_salary_top10": (jobs.industry_salary_top10, marts.INDUSTRY_SALARY_TOP10_SQL),
    "hiring_by_location_top10": (jobs.hiring_by_location_top10, marts.HIRING_BY_LOCATION_TOP10_SQL),
    "salary_by_experience_level": (jobs.salary_by_experience_level, marts.SALARY_BY_EXPERIENCE_LEVEL_SQL),
    "remote_share_by_week": (jobs.remote_share_by_week, analysis.REMOTE_SHARE_BY_WEEK_SQL),
    "benefit_coverage": (jobs.benefit_coverage, marts.BENEFIT_COVERAGE_SQL),
    "week_assign": (jobs.week_assign, bronze.WEEK_ASSIGN_SQL),
    "bronze_postings_week": (jobs.bronze_postings_week, bronze.BRONZE_POSTINGS_WEEK_SQL),
    "bronze_employee_counts_week": (jobs.bronze_employee_counts_week, bronze.BRONZE_EMPLOYEE_COUNTS_WEEK_SQL),
    "bronze_postings_full": (jobs.bronze_postings_full, bronze.BRONZE_POSTINGS_FULL_SQL),
    "bronze_postings_day": (jobs.bronze_postings_day, bronze.BRONZE_POSTINGS_DAY_SQL),
    "lake_read_week": (jobs.lake_read_week, bronze.LAKE_READ_WEEK_SQL),
    "weekly_hiring_volume": (jobs.weekly_hiring_volume, analysis.WEEKLY_HIRING_VOLUME_SQL),
    "company_latest_headcount": (jobs.company_latest_headcount, analysis.COMPANY_LATEST_HEADCOUNT_SQL),
    "hiring_by_headcount": (jobs.hiring_by_headcount, hiring.HIRING_BY_HEADCOUNT_SQL),
    "open_jobs_by_week": (jobs.open_jobs_by_week, hiring.OPEN_JOBS_BY_WEEK_SQL),
    "demand_shifts": (jobs.demand_shifts, demand.DEMAND_SHIFTS_SQL),
    "dedup_audit": (jobs.dedup_audit, analysis.DEDUP_AUDIT_SQL),
    "fk_orphans": (jobs.fk_orphans, ingest.FK_ORPHANS_SQL),
    "load_coerce_patch": (jobs.load_coerce_patch, ingest.LOAD_COERCE_PATCH_SQL),
    "bronze_snapshot": (jobs.bronze_snapshot, layers.BRONZE_SNAPSHOT_SQL),
    "static_layers_refresh": (jobs.static_layers_refresh, layers.STATIC_LAYERS_REFRESH_SQL),
    "full_refresh": (jobs.full_refresh, layers.FULL_REFRESH_SQL),
    "marts_build": (jobs.marts_build, layers.MARTS_BUILD_SQL),
    "write_metrics": (jobs.write_metrics, layers.WRITE_METRICS_SQL),
    "warehouse_publish": (jobs.warehouse_publish, layers.WAREHOUSE_PUBLISH_SQL),
    "weekly_postings_refresh": (jobs.weekly_postings_refresh, layers.WEEKLY_POSTINGS_REFRESH_SQL),
    "weekly_employee_counts_refresh": (jobs.weekly_employee_counts_refresh, layers.WEEKLY_EMPLOYEE_COUNTS_REFRESH_SQL),
    "week_backfill": (jobs.week_backfill, layers.WEEK_BACKFILL_SQL),
    "schema_conform": (jobs.schema_conform, jobs.SCHEMA_CONFORM_SQL),
    "schema_widen": (jobs.schema_widen, jobs.SCHEMA_WIDEN_SQL),
    "table_upsert": (jobs.table_upsert, jobs.TABLE_UPSERT_SQL),
}

# Queries whose sort order is part of the result.
ORDERED = set(marts.MART_SQL) | {
    "skills_demand_top20",
    "industry_salary_top10",
    "hiring_by_location_top10",
    "salary_by_experience_level",
    "remote_share_by_week",
    "benefit_coverage",
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sf001(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), sql, sf001, ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(n for n in CASES if n not in {"week_backfill", "full_refresh", "lake_read_week"}))
def test_matches_reference_odd(spark, odd, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd), sql, odd)
