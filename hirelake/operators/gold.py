"""Gold model: the postings and companies facts and seven dimension tables.

The "dimensions" are child and bridge tables keyed by job or company, so
joining them to a fact multiplies rows; marts account for that explicitly.
Lookup joins (skills, industries) are plain equi-joins: the lookups are tiny,
so Spark's size-checked broadcast threshold turns them into broadcast joins,
and a lookup that ever grows past it falls back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.silver import (
    SILVER_BENEFITS_SQL,
    SILVER_COMPANIES_SQL,
    SILVER_COMPANY_INDUSTRIES_SQL,
    SILVER_COMPANY_SPECIALITIES_SQL,
    SILVER_EMPLOYEE_COUNTS_SQL,
    SILVER_INDUSTRIES_SQL,
    SILVER_JOB_INDUSTRIES_SQL,
    SILVER_JOB_SKILLS_SQL,
    SILVER_POSTINGS_SQL,
    SILVER_SALARIES_SQL,
    SILVER_SKILLS_SQL,
)
from hirelake.schemas import POSTINGS, POSTINGS_PAY_COLUMNS

FACT_POSTINGS_COLUMNS = [c for c in POSTINGS.names if c not in POSTINGS_PAY_COLUMNS]
# Partition columns of weekly datasets pass through publishing unchanged.
PASS_THROUGH = ("week_start",)


def _passed(df: DataFrame) -> list[str]:
    return [c for c in PASS_THROUGH if c in df.columns]


def dim_job_skills(silver_job_skills: DataFrame, silver_skills: DataFrame) -> DataFrame:
    """Skill names for job skill codes; a code without a match keeps a NULL name."""
    return (
        silver_job_skills.join(silver_skills, "skill_abr", "left")
        .select("job_id", "skill_abr", "skill_name")
        .distinct()
    )


def dim_job_industries(silver_job_industries: DataFrame, silver_industries: DataFrame) -> DataFrame:
    """Industry names for job industry ids; an unknown id keeps a NULL name."""
    return (
        silver_job_industries.join(silver_industries, "industry_id", "left")
        .select("job_id", "industry_id", "industry_name")
        .distinct()
    )


def dim_company_industries(
    silver_company_industries: DataFrame, silver_industries: DataFrame
) -> DataFrame:
    """Industry ids for company industry names by exact, case-sensitive name match.

    Unmatched and empty names are dropped; a name held by two ids gives two rows.
    """
    names = silver_industries.where(F.col("industry_name") != "")
    return (
        silver_company_industries.join(
            names, silver_company_industries["industry"] == names["industry_name"], "inner"
        )
        .select("company_id", "industry_id", "industry_name")
        .distinct()
    )


def dim_job_benefits(silver_benefits: DataFrame) -> DataFrame:
    """Cleaned benefits, published unchanged."""
    return silver_benefits.select("job_id", "inferred", "benefit_type")


def dim_job_salaries(silver_salaries: DataFrame) -> DataFrame:
    """Cleaned salaries with imputed medians: the only salary source the marts read."""
    return silver_salaries.select(
        "salary_id",
        "job_id",
        "max_salary",
        "med_salary",
        "min_salary",
        "pay_period",
        "currency",
        "compensation_type",
    )


def dim_company_specialities(silver_company_specialities: DataFrame) -> DataFrame:
    """Unquoted company speciality tags, published unchanged."""
    return silver_company_specialities.select("company_id", "speciality")


def dim_employee_counts(silver_employee_counts: DataFrame) -> DataFrame:
    """Headcount snapshots with times in milliseconds (week_start kept when present)."""
    df = silver_employee_counts
    return df.select("company_id", "employee_count", "follower_count", "time_recorded", *_passed(df))


def fact_companies(silver_companies: DataFrame) -> DataFrame:
    """Cleaned companies, nine columns without the size band."""
    return silver_companies.select(
        "company_id", "name", "description", "state", "country", "city", "zip_code", "address", "url"
    )


def fact_postings(silver_postings: DataFrame) -> DataFrame:
    """Silver postings without their pay columns; repeats are not removed again."""
    return silver_postings.select(FACT_POSTINGS_COLUMNS + _passed(silver_postings))


# DuckDB reference SQL over the raw tables for each gold dataset.
DIM_JOB_SKILLS_SQL = f"""
SELECT DISTINCT js.job_id, js.skill_abr, sk.skill_name
FROM ({SILVER_JOB_SKILLS_SQL}) js LEFT JOIN ({SILVER_SKILLS_SQL}) sk ON js.skill_abr = sk.skill_abr
"""

DIM_JOB_INDUSTRIES_SQL = f"""
SELECT DISTINCT ji.job_id, ji.industry_id, i.industry_name
FROM ({SILVER_JOB_INDUSTRIES_SQL}) ji LEFT JOIN ({SILVER_INDUSTRIES_SQL}) i ON ji.industry_id = i.industry_id
"""

DIM_COMPANY_INDUSTRIES_SQL = f"""
SELECT DISTINCT ci.company_id, i.industry_id, i.industry_name
FROM ({SILVER_COMPANY_INDUSTRIES_SQL}) ci JOIN ({SILVER_INDUSTRIES_SQL}) i ON ci.industry = i.industry_name
WHERE i.industry_name <> ''
"""

DIM_JOB_BENEFITS_SQL = SILVER_BENEFITS_SQL
DIM_JOB_SALARIES_SQL = SILVER_SALARIES_SQL
DIM_COMPANY_SPECIALITIES_SQL = SILVER_COMPANY_SPECIALITIES_SQL
DIM_EMPLOYEE_COUNTS_SQL = SILVER_EMPLOYEE_COUNTS_SQL
FACT_COMPANIES_SQL = SILVER_COMPANIES_SQL

FACT_POSTINGS_SQL = f"SELECT {', '.join(FACT_POSTINGS_COLUMNS)} FROM ({SILVER_POSTINGS_SQL}) s"

GOLD_SQL = {
    "dim_job_skills": DIM_JOB_SKILLS_SQL,
    "dim_job_industries": DIM_JOB_INDUSTRIES_SQL,
    "dim_company_industries": DIM_COMPANY_INDUSTRIES_SQL,
    "dim_job_benefits": DIM_JOB_BENEFITS_SQL,
    "dim_job_salaries": DIM_JOB_SALARIES_SQL,
    "dim_company_specialities": DIM_COMPANY_SPECIALITIES_SQL,
    "dim_employee_counts": DIM_EMPLOYEE_COUNTS_SQL,
    "fact_companies": FACT_COMPANIES_SQL,
    "fact_postings": FACT_POSTINGS_SQL,
}
