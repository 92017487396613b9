"""A tiny job market built here, with the marts worked out by hand.

The rows are made up for the test.  They cover a dropped empty company name,
a NULL company name, imputed medians, a NULL salary row, a skill code with a
trailing CR, an unknown skill code, a quoted industry name and an unknown
industry id.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hirelake.plans import jobs
from hirelake.schemas import RAW_TABLES


def _posting(job_id, company, title, location, t):
    row = {c: None for c in RAW_TABLES["postings"].names}
    row.update(job_id=job_id, company_name=company, title=title, location=location, original_listed_time=t)
    return tuple(row[c] for c in RAW_TABLES["postings"].names)


TABLES = {
    "postings": [
        _posting(1, "Acme", "Engineer", "Austin", 1704067200000),
        _posting(2, "Acme", "Analyst", "Austin", 1704671999999),
        _posting(3, "Birch", "Engineer", "Boston", 1704672000000),
        _posting(4, "", "Engineer", "Boston", 1704067200000),
        _posting(5, None, "Analyst", "Boston", 1704067200000),
        _posting(6, "Birch", "Clerk", "Denver", 1704672000000),
    ],
    "salaries": [
        (10, 1, 200, 0, 100, None, None, None),
        (11, 1, 300, 0, 200, None, None, None),
        (12, 2, 0, 20, 0, None, None, None),
        (13, 3, 500, None, None, None, None, None),
        (14, 4, 1000, 0, 800, None, None, None),
    ],
    "skills": [("ENG", "Engineering"), ("FIN", "Finance")],
    "job_skills": [(1, "ENG"), (1, "ENG\r"), (2, "FIN"), (2, "XXX"), (3, "ENG"), (4, "ENG")],
    "industries": [(1, '"Oil, Gas"'), (2, "Retail"), (3, "")],
    "job_industries": [(1, 1), (2, 1), (2, 9), (3, 2), (4, 2)],
    "company_industries": [(100, '"Oil, Gas"'), (100, "Oil, Gas"), (101, "retail"), (102, ""), (103, "Retail")],
}


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tiny")
    for name, rows in TABLES.items():
        spec = RAW_TABLES[name]
        if name == "salaries":
            text = spark.createDataFrame(
                rows,
                "salary_id bigint, job_id bigint, max_salary int, med_salary int, min_salary int, "
                "pay_period string, currency string, compensation_type string",
            )
            df = text.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema])
        else:
            df = spark.createDataFrame(rows, spec.schema)
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _rows(df):
    return [tuple(round(v, 3) if isinstance(v, float) else v for v in r) for r in df.collect()]


def test_company_industries(spark, tiny):
    assert sorted(_rows(jobs.dim_company_industries(spark, tiny))) == [(100, 1, "Oil, Gas"), (103, 2, "Retail")]


def test_top_companies(spark, tiny):
    assert _rows(jobs.top_companies_hiring(spark, tiny)) == [("Acme", 2), ("Birch", 2)]


def test_salary_by_title(spark, tiny):
    assert _rows(jobs.salary_by_title(spark, tiny)) == [("Engineer", 200.0, 100.0, 500.0), ("Analyst", 20.0, 0.0, 0.0)]


def test_salary_by_location(spark, tiny):
    assert _rows(jobs.salary_by_location(spark, tiny)) == [("Boston", None, None, 500.0), ("Austin", 140.0, 0.0, 300.0)]


def test_salary_by_skill(spark, tiny):
    assert _rows(jobs.salary_by_skill(spark, tiny)) == [
        ("Engineering", 200.0, 100.0, 500.0),
        ("Finance", 20.0, 0.0, 0.0),
        (None, 20.0, 0.0, 0.0),
    ]


def test_skills_demand(spark, tiny):
    assert _rows(jobs.skills_demand(spark, tiny)) == [("Engineering", 3), ("Finance", 1), (None, 1)]


def test_industry_salary(spark, tiny):
    assert _rows(jobs.industry_salary(spark, tiny)) == [
        ("Retail", 1, None, None, 500.0),
        ("Oil, Gas", 2, 140.0, 100.0, 166.667),
        (None, 1, 20.0, 0.0, 0.0),
    ]


def test_hiring_trend_by_location(spark, tiny):
    assert _rows(jobs.hiring_trend_by_location(spark, tiny)) == [
        ("Austin", 2, 140.0),
        ("Boston", 1, None),
        ("Denver", 1, None),
    ]
