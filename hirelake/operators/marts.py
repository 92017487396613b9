"""Marts on hiring volume, skill demand and pay.

Pay marts are defined over joined rows: every combination of a gold posting
row, a bridge row (skill or industry) and a salary row with the same job_id.
Instead of materialising that product, each input is first reduced to one row
per job (or per job and group value) carrying a multiplicity and the exact
decimal sums, and the reduced inputs are joined on job_id.  Sums over the
product equal multiplicity-weighted sums over the reduced rows, so the
results are exact, the joins are one-to-one on job_id, and a job with many
skills and several salary rows never multiplies shuffle volume.  Group
aggregations run partially on the map side, so a hot group (a skill held by a
tenth of all rows, a company posting a tenth of all jobs) does not land on a
single task.

Every sort is descending by the measure with NULLs first, then ascending by
the group value with NULLs last; ties at a cut are broken by that order.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.operators.gold import (
    DIM_JOB_BENEFITS_SQL,
    DIM_JOB_INDUSTRIES_SQL,
    DIM_JOB_SALARIES_SQL,
    DIM_JOB_SKILLS_SQL,
    FACT_POSTINGS_SQL,
)

WEIGHT = "_w"


def _order(measure: str, key: str) -> list[Column]:
    return [F.desc_nulls_first(measure), F.asc_nulls_last(key)]


def _weighted_mean(total: str, count: str) -> Column:
    """Mean over joined rows from per-job decimal sums and value counts."""
    return F.try_divide(
        F.sum(F.col(total) * F.col(WEIGHT)).cast("double"),
        F.sum(F.col(count) * F.col(WEIGHT)),
    )


def pay_per_job(dim_job_salaries: DataFrame) -> DataFrame:
    """One row per salaried job: exact sums and counts of each pay column."""
    return dim_job_salaries.groupBy("job_id").agg(
        F.sum("med_salary").alias("med_sum"),
        F.count("med_salary").alias("med_n"),
        F.sum("min_salary").alias("min_sum"),
        F.count("min_salary").alias("min_n"),
        F.sum("max_salary").alias("max_sum"),
        F.count("max_salary").alias("max_n"),
        F.min("min_salary").alias("min_low"),
        F.max("max_salary").alias("max_high"),
        F.count(F.lit(1)).alias("pay_rows"),
    )


def _rows_per(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(WEIGHT))


def _sorted(df: DataFrame, measure: str, key: str, ordered: bool) -> DataFrame:
    """The mart in its defined order, or unordered for storing (order is restored on reading)."""
    return df.orderBy(*_order(measure, key)) if ordered else df


def _salary_stats(joined: DataFrame, key: str, ordered: bool) -> DataFrame:
    stats = joined.groupBy(key).agg(
        _weighted_mean("med_sum", "med_n").alias("avg_salary"),
        F.min("min_low").cast("double").alias("min_salary"),
        F.max("max_high").cast("double").alias("max_salary"),
    )
    return _sorted(stats, "avg_salary", key, ordered)


def top_companies_hiring(fact_postings: DataFrame, n: int = 20) -> DataFrame:
    """Employers by number of gold posting rows, by exact company name."""
    return (
        fact_postings.groupBy("company_name")
        .agg(F.count(F.lit(1)).alias("num_postings"))
        .orderBy(*_order("num_postings", "company_name"))
        .limit(n)
    )


def salary_by_title(fact_postings: DataFrame, dim_job_salaries: DataFrame, ordered: bool = True) -> DataFrame:
    """Salary statistics per exact title over postings joined to salary rows."""
    postings = _rows_per(fact_postings, "job_id", "title")
    joined = postings.join(pay_per_job(dim_job_salaries), "job_id")
    return _salary_stats(joined, "title", ordered)


def salary_by_location(fact_postings: DataFrame, dim_job_salaries: DataFrame, ordered: bool = True) -> DataFrame:
    """Salary statistics per unparsed location string."""
    postings = _rows_per(fact_postings, "job_id", "location")
    joined = postings.join(pay_per_job(dim_job_salaries), "job_id")
    return _salary_stats(joined, "location", ordered)


def salary_by_experience_level(
    fact_postings: DataFrame, dim_job_salaries: DataFrame, ordered: bool = True
) -> DataFrame:
    """Salary statistics per experience level, over the same joined rows as by title."""
    postings = _rows_per(fact_postings, "job_id", "formatted_experience_level")
    joined = postings.join(pay_per_job(dim_job_salaries), "job_id")
    return _salary_stats(joined, "formatted_experience_level", ordered)


def postings_by_company_size(fact_postings: DataFrame, companies: DataFrame) -> DataFrame:
    """Posting rows and distinct jobs per size band of the company that posts them.

    `companies` has one row per company_id.  Postings of unknown companies, and
    of companies of unknown size, form the NULL band.
    """
    jobs = fact_postings.groupBy("company_id", "job_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        jobs.join(companies.select("company_id", "company_size"), "company_id", "left")
        .groupBy("company_size")
        .agg(F.sum("n").alias("postings"), F.countDistinct("job_id").alias("distinct_jobs"))
    )


def salary_by_skill(
    fact_postings: DataFrame, dim_job_skills: DataFrame, dim_job_salaries: DataFrame, ordered: bool = True
) -> DataFrame:
    """Salary statistics per skill name; a salary counts once per skill of its job."""
    posting_rows = _rows_per(fact_postings, "job_id").withColumnRenamed(WEIGHT, "_p")
    skill_rows = _rows_per(dim_job_skills, "job_id", "skill_name").withColumnRenamed(WEIGHT, "_k")
    joined = (
        pay_per_job(dim_job_salaries)
        .join(posting_rows, "job_id")
        .join(skill_rows, "job_id")
        .withColumn(WEIGHT, F.col("_p") * F.col("_k"))
    )
    return _salary_stats(joined, "skill_name", ordered)


def skills_demand(dim_job_skills: DataFrame, ordered: bool = True) -> DataFrame:
    """Job-skill rows per skill name; postings are not joined."""
    counts = dim_job_skills.groupBy("skill_name").agg(F.count(F.lit(1)).alias("demand_count"))
    return _sorted(counts, "demand_count", "skill_name", ordered)


def skills_demand_top(dim_job_skills: DataFrame, n: int = 20) -> DataFrame:
    return skills_demand(dim_job_skills).limit(n)


def benefit_coverage(fact_postings: DataFrame, dim_job_benefits: DataFrame) -> DataFrame:
    """Per benefit type: distinct posted jobs offering it and their share of all posted jobs.

    Only benefits of jobs that appear in the gold postings count.  The total is
    a scalar subquery, planned once and broadcast as a value, not a cross join.
    """
    posted = fact_postings.select("job_id").distinct()
    offered = dim_job_benefits.select("job_id", "benefit_type").join(posted, "job_id", "left_semi").distinct()
    total = posted.agg(F.count(F.lit(1))).scalar()
    return (
        offered.groupBy("benefit_type")
        .agg(F.count(F.lit(1)).alias("jobs"))
        .withColumn("share", F.col("jobs") / total)
        .orderBy(*_order("jobs", "benefit_type"))
    )


def industry_salary(
    fact_postings: DataFrame, dim_job_industries: DataFrame, dim_job_salaries: DataFrame, ordered: bool = True
) -> DataFrame:
    """Per industry: distinct salaried jobs and mean median, minimum and maximum pay."""
    posting_rows = _rows_per(fact_postings, "job_id").withColumnRenamed(WEIGHT, "_p")
    industry_rows = _rows_per(dim_job_industries, "job_id", "industry_name").withColumnRenamed(WEIGHT, "_k")
    joined = (
        pay_per_job(dim_job_salaries)
        .join(posting_rows, "job_id")
        .join(industry_rows, "job_id")
        .withColumn(WEIGHT, F.col("_p") * F.col("_k"))
    )
    # One reduced row per (job, industry): counting rows counts distinct jobs.
    stats = joined.groupBy("industry_name").agg(
        F.count(F.lit(1)).alias("total_jobs"),
        _weighted_mean("med_sum", "med_n").alias("avg_median_salary"),
        _weighted_mean("min_sum", "min_n").alias("avg_min_salary"),
        _weighted_mean("max_sum", "max_n").alias("avg_max_salary"),
    )
    return _sorted(stats, "avg_median_salary", "industry_name", ordered)


def industry_salary_top(
    fact_postings: DataFrame, dim_job_industries: DataFrame, dim_job_salaries: DataFrame, n: int = 10
) -> DataFrame:
    return industry_salary(fact_postings, dim_job_industries, dim_job_salaries).limit(n)


def hiring_trend_by_location(fact_postings: DataFrame, dim_job_salaries: DataFrame, ordered: bool = True) -> DataFrame:
    """Per location: distinct posted jobs and mean median pay; unpaid postings stay."""
    postings = _rows_per(fact_postings, "job_id", "location")
    joined = postings.join(pay_per_job(dim_job_salaries), "job_id", "left")
    stats = joined.groupBy("location").agg(
        F.count(F.lit(1)).alias("total_jobs"),
        _weighted_mean("med_sum", "med_n").alias("avg_salary"),
    )
    return _sorted(stats, "total_jobs", "location", ordered)


def hiring_by_location_top(fact_postings: DataFrame, dim_job_salaries: DataFrame, n: int = 10) -> DataFrame:
    return hiring_trend_by_location(fact_postings, dim_job_salaries).limit(n)


# The seven marts stored as tables, with their sort order for reading them back.
MART_ORDER = {
    "top_companies_hiring": ("num_postings", "company_name"),
    "salary_by_title": ("avg_salary", "title"),
    "salary_by_location": ("avg_salary", "location"),
    "salary_by_skill": ("avg_salary", "skill_name"),
    "skills_demand": ("demand_count", "skill_name"),
    "industry_salary": ("avg_median_salary", "industry_name"),
    "hiring_trend_by_location": ("total_jobs", "location"),
}


def sorted_mart(name: str, df: DataFrame) -> DataFrame:
    """A stored mart read back in its defined order."""
    measure, key = MART_ORDER[name]
    return df.orderBy(*_order(measure, key))


# The gold tables each stored mart reads, in argument order.
MART_INPUTS: dict[str, tuple[str, ...]] = {
    "top_companies_hiring": ("fact_postings",),
    "salary_by_title": ("fact_postings", "dim_job_salaries"),
    "salary_by_location": ("fact_postings", "dim_job_salaries"),
    "salary_by_skill": ("fact_postings", "dim_job_skills", "dim_job_salaries"),
    "skills_demand": ("dim_job_skills",),
    "industry_salary": ("fact_postings", "dim_job_industries", "dim_job_salaries"),
    "hiring_trend_by_location": ("fact_postings", "dim_job_salaries"),
}

# The columns of the gold postings that each stored mart reads.
MART_POSTINGS_COLUMNS: dict[str, tuple[str, ...]] = {
    "top_companies_hiring": ("company_name",),
    "salary_by_title": ("job_id", "title"),
    "salary_by_location": ("job_id", "location"),
    "salary_by_skill": ("job_id",),
    "industry_salary": ("job_id",),
    "hiring_trend_by_location": ("job_id", "location"),
}

_MART_FUNCTIONS = {
    "salary_by_title": salary_by_title,
    "salary_by_location": salary_by_location,
    "salary_by_skill": salary_by_skill,
    "skills_demand": skills_demand,
    "industry_salary": industry_salary,
    "hiring_trend_by_location": hiring_trend_by_location,
}


def build_mart(name: str, gold: Callable[[str], DataFrame], ordered: bool = False) -> DataFrame:
    """One mart from the gold tables it reads; `gold(name)` returns a gold table.

    By default the rows come unordered, ready to store: a stored mart is read
    back with sorted_mart, so sorting before the write would only add a
    range-partitioning pass.  The top-twenty mart is always cut in order.
    """
    inputs = [gold(n) for n in MART_INPUTS[name]]
    if name == "top_companies_hiring":
        return top_companies_hiring(*inputs)
    return _MART_FUNCTIONS[name](*inputs, ordered=ordered)


def build_marts(gold: Callable[[str], DataFrame], ordered: bool = False) -> dict[str, DataFrame]:
    """The seven marts, keyed by mart name."""
    return {name: build_mart(name, gold, ordered) for name in MART_INPUTS}


# DuckDB reference SQL over the raw tables.  Each mart is stated directly over
# the joined rows, without the per-job reduction the Spark plans use.
GOLD_CTES_SQL = f"""
WITH fact_postings AS ({FACT_POSTINGS_SQL}),
dim_job_salaries AS ({DIM_JOB_SALARIES_SQL}),
dim_job_skills AS ({DIM_JOB_SKILLS_SQL}),
dim_job_industries AS ({DIM_JOB_INDUSTRIES_SQL})
"""


def _mean_sql(c: str) -> str:
    return f"CAST(SUM({c}) AS DOUBLE) / NULLIF(COUNT({c}), 0)"


def _salary_stats_sql(key: str, joins: str) -> str:
    return f"""{GOLD_CTES_SQL}
SELECT {key}, {_mean_sql('s.med_salary')} AS avg_salary,
  CAST(MIN(s.min_salary) AS DOUBLE) AS min_salary, CAST(MAX(s.max_salary) AS DOUBLE) AS max_salary
FROM fact_postings p {joins}
GROUP BY {key}
ORDER BY avg_salary DESC NULLS FIRST, {key} ASC NULLS LAST
"""


TOP_COMPANIES_HIRING_SQL = f"""{GOLD_CTES_SQL}
SELECT company_name, COUNT(*) AS num_postings FROM fact_postings
GROUP BY company_name
ORDER BY num_postings DESC NULLS FIRST, company_name ASC NULLS LAST
LIMIT 20
"""

SALARY_BY_TITLE_SQL = _salary_stats_sql("title", "JOIN dim_job_salaries s ON p.job_id = s.job_id")
SALARY_BY_LOCATION_SQL = _salary_stats_sql("location", "JOIN dim_job_salaries s ON p.job_id = s.job_id")
SALARY_BY_SKILL_SQL = _salary_stats_sql(
    "skill_name",
    "JOIN dim_job_skills k ON p.job_id = k.job_id JOIN dim_job_salaries s ON p.job_id = s.job_id",
)

SALARY_BY_EXPERIENCE_LEVEL_SQL = _salary_stats_sql(
    "formatted_experience_level", "JOIN dim_job_salaries s ON p.job_id = s.job_id"
)

BENEFIT_COVERAGE_SQL = f"""
WITH fact_postings AS ({FACT_POSTINGS_SQL}),
dim_job_benefits AS ({DIM_JOB_BENEFITS_SQL}),
posted AS (SELECT DISTINCT job_id FROM fact_postings),
offered AS (
  SELECT DISTINCT b.job_id, b.benefit_type FROM dim_job_benefits b
  WHERE EXISTS (SELECT 1 FROM posted p WHERE p.job_id = b.job_id)
)
SELECT benefit_type, COUNT(*) AS jobs, CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM posted) AS share
FROM offered GROUP BY benefit_type
ORDER BY jobs DESC NULLS FIRST, benefit_type ASC NULLS LAST
"""

SKILLS_DEMAND_SQL = f"""{GOLD_CTES_SQL}
SELECT skill_name, COUNT(*) AS demand_count FROM dim_job_skills
GROUP BY skill_name
ORDER BY demand_count DESC NULLS FIRST, skill_name ASC NULLS LAST
"""

INDUSTRY_SALARY_SQL = f"""{GOLD_CTES_SQL}
SELECT i.industry_name, COUNT(DISTINCT p.job_id) AS total_jobs,
  {_mean_sql('s.med_salary')} AS avg_median_salary,
  {_mean_sql('s.min_salary')} AS avg_min_salary,
  {_mean_sql('s.max_salary')} AS avg_max_salary
FROM fact_postings p
JOIN dim_job_industries i ON p.job_id = i.job_id
JOIN dim_job_salaries s ON p.job_id = s.job_id
GROUP BY i.industry_name
ORDER BY avg_median_salary DESC NULLS FIRST, i.industry_name ASC NULLS LAST
"""

HIRING_TREND_BY_LOCATION_SQL = f"""{GOLD_CTES_SQL}
SELECT p.location, COUNT(DISTINCT p.job_id) AS total_jobs, {_mean_sql('s.med_salary')} AS avg_salary
FROM fact_postings p LEFT JOIN dim_job_salaries s ON p.job_id = s.job_id
GROUP BY p.location
ORDER BY total_jobs DESC NULLS FIRST, p.location ASC NULLS LAST
"""

SKILLS_DEMAND_TOP20_SQL = SKILLS_DEMAND_SQL + "LIMIT 20\n"
INDUSTRY_SALARY_TOP10_SQL = INDUSTRY_SALARY_SQL + "LIMIT 10\n"
HIRING_BY_LOCATION_TOP10_SQL = HIRING_TREND_BY_LOCATION_SQL + "LIMIT 10\n"

MART_SQL = {
    "top_companies_hiring": TOP_COMPANIES_HIRING_SQL,
    "salary_by_title": SALARY_BY_TITLE_SQL,
    "salary_by_location": SALARY_BY_LOCATION_SQL,
    "salary_by_skill": SALARY_BY_SKILL_SQL,
    "skills_demand": SKILLS_DEMAND_SQL,
    "industry_salary": INDUSTRY_SALARY_SQL,
    "hiring_trend_by_location": HIRING_TREND_BY_LOCATION_SQL,
}
