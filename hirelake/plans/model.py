"""Lazy silver and gold layers computed from any source of tables.

`source(name)` returns a table by name: raw tables for a one-plan run, or a
stored lower layer when layers are refreshed one after another.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame

from hirelake.operators import gold as g
from hirelake.operators import silver as s
from hirelake.schemas import RAW_TABLES

Source = Callable[[str], DataFrame]

SILVER_NAMES = tuple(s.CLEANERS)

# gold dataset -> the silver datasets it reads
GOLD_INPUTS: dict[str, tuple[str, ...]] = {
    "dim_job_skills": ("silver_job_skills", "silver_skills"),
    "dim_job_industries": ("silver_job_industries", "silver_industries"),
    "dim_company_industries": ("silver_company_industries", "silver_industries"),
    "dim_job_benefits": ("silver_benefits",),
    "dim_job_salaries": ("silver_salaries",),
    "dim_company_specialities": ("silver_company_specialities",),
    "dim_employee_counts": ("silver_employee_counts",),
    "fact_companies": ("silver_companies",),
    "fact_postings": ("silver_postings",),
}

GOLD_BUILDERS: dict[str, Callable[..., DataFrame]] = {
    "dim_job_skills": g.dim_job_skills,
    "dim_job_industries": g.dim_job_industries,
    "dim_company_industries": g.dim_company_industries,
    "dim_job_benefits": g.dim_job_benefits,
    "dim_job_salaries": g.dim_job_salaries,
    "dim_company_specialities": g.dim_company_specialities,
    "dim_employee_counts": g.dim_employee_counts,
    "fact_companies": g.fact_companies,
    "fact_postings": g.fact_postings,
}

# The gold tables each mart reads.
MART_GOLD_INPUTS = ("fact_postings", "dim_job_salaries", "dim_job_skills", "dim_job_industries")


def silver_columns(name: str) -> list[str]:
    """Column names of a silver dataset, in order."""
    table, _ = s.CLEANERS[name]
    if name == "silver_companies":
        return [c for c in RAW_TABLES[table].names if c != "company_size"]
    return RAW_TABLES[table].names


def silver_table(source: Source, name: str) -> DataFrame:
    table, _ = s.CLEANERS[name]
    return s.silver(name, source(table))


def gold_table(silver_source: Source, name: str) -> DataFrame:
    return GOLD_BUILDERS[name](*[silver_source(n) for n in GOLD_INPUTS[name]])


def gold_from_raw(raw: Source, name: str) -> DataFrame:
    """A gold table computed in one lazy plan from raw tables."""
    return gold_table(lambda n: silver_table(raw, n), name)
