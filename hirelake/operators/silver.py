"""Silver cleaning: each table is cleaned first, then exact repeats are removed.

Nothing is deduplicated by key: rows that share a key but differ anywhere else
all stay.  `CLEANERS` maps each silver dataset to its source table and its
cleaning step, so audits can count rows on either side of the repeat removal.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.pay import impute_median
from hirelake.functions.text import strip_line_breaks, unquote_first_span
from hirelake.schemas import COMPANIES, POSTINGS
from hirelake.session import broadcast_if_few

_ADDRESS_COLUMNS = ("state", "country", "city", "address")
# Partition columns of weekly datasets pass through cleaning unchanged.
PASS_THROUGH = ("week_start",)


def _passed(df: DataFrame) -> list[str]:
    return [c for c in PASS_THROUGH if c in df.columns]


def clean_companies(df: DataFrame) -> DataFrame:
    """'0' means "unknown" in address fields: it becomes ''.  Zip codes are never NULL."""
    replaced = {c: F.when(F.col(c) == "0", F.lit("")).otherwise(F.col(c)) for c in _ADDRESS_COLUMNS}
    replaced["zip_code"] = F.when(
        F.col("zip_code").isNull() | (F.col("zip_code") == "0"), F.lit("")
    ).otherwise(F.col("zip_code"))
    cols = [c for c in COMPANIES.names if c != "company_size"]
    return df.withColumns(replaced).select(cols + _passed(df))


def clean_company_industries(df: DataFrame) -> DataFrame:
    return df.select("company_id", unquote_first_span(F.col("industry")).alias("industry"), *_passed(df))


def clean_company_specialities(df: DataFrame) -> DataFrame:
    return df.select("company_id", unquote_first_span(F.col("speciality")).alias("speciality"), *_passed(df))


def clean_employee_counts(df: DataFrame) -> DataFrame:
    """Recording times go from epoch seconds to milliseconds, exactly once."""
    return df.select(
        "company_id",
        "employee_count",
        "follower_count",
        (F.col("time_recorded") * F.lit(1000)).alias("time_recorded"),
        *_passed(df),
    )


def clean_job_skills(df: DataFrame) -> DataFrame:
    return df.select("job_id", strip_line_breaks(F.col("skill_abr")).alias("skill_abr"), *_passed(df))


def clean_benefits(df: DataFrame) -> DataFrame:
    return df.select("job_id", "inferred", "benefit_type", *_passed(df))


def clean_industries(df: DataFrame) -> DataFrame:
    return df.select("industry_id", unquote_first_span(F.col("industry_name")).alias("industry_name"), *_passed(df))


def clean_job_industries(df: DataFrame) -> DataFrame:
    return df.select("job_id", "industry_id", *_passed(df))


def clean_salaries(df: DataFrame) -> DataFrame:
    med = impute_median(F.col("med_salary"), F.col("min_salary"), F.col("max_salary"))
    return df.select(
        "salary_id",
        "job_id",
        "max_salary",
        med.alias("med_salary"),
        "min_salary",
        "pay_period",
        "currency",
        "compensation_type",
        *_passed(df),
    )


def clean_skills(df: DataFrame) -> DataFrame:
    """Skill names keep their CR and LF characters; only job skill codes lose them."""
    return df.select("skill_abr", "skill_name", *_passed(df))


def clean_postings(df: DataFrame) -> DataFrame:
    """Postings without a company name are dropped (' ' is a name); medians imputed."""
    med = impute_median(F.col("med_salary"), F.col("min_salary"), F.col("max_salary"))
    kept = df.where(F.col("company_name").isNotNull() & (F.col("company_name") != ""))
    cols = [med.alias(c) if c == "med_salary" else F.col(c) for c in POSTINGS.names]
    return kept.select(cols + [F.col(c) for c in _passed(df)])


# silver dataset -> (source table, cleaning step before repeat removal)
CLEANERS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "silver_companies": ("companies", clean_companies),
    "silver_company_industries": ("company_industries", clean_company_industries),
    "silver_company_specialities": ("company_specialities", clean_company_specialities),
    "silver_employee_counts": ("employee_counts", clean_employee_counts),
    "silver_job_skills": ("job_skills", clean_job_skills),
    "silver_benefits": ("benefits", clean_benefits),
    "silver_industries": ("industries", clean_industries),
    "silver_job_industries": ("job_industries", clean_job_industries),
    "silver_salaries": ("salaries", clean_salaries),
    "silver_skills": ("skills", clean_skills),
    "silver_postings": ("postings", clean_postings),
}

# The two silver datasets refreshed a week at a time.
WEEKLY_SILVER = {"postings": "silver_postings", "employee_counts": "silver_employee_counts"}


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a whole row.  Every field is led by its length, so borders count and NULL is not ''."""
    texts = [F.col(c).cast("string") for c in df.columns]
    fields = [F.coalesce(F.concat(F.length(t), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*fields).cast("binary"), 256))


def silver(name: str, source: DataFrame, columns: tuple[str, ...] = ()) -> DataFrame:
    """Clean a source table into the named silver dataset (repeats removed).

    With `columns`, only these are returned, one row per silver row.  A digest
    stands for the rest of the row, so wide columns such as descriptions are
    read but not shuffled.
    """
    _, clean = CLEANERS[name]
    cleaned = clean(source)
    if not columns:
        return cleaned.distinct()
    return cleaned.select(*columns, row_digest(cleaned).alias("_row")).distinct().select(*columns)


def without_repeats(df: DataFrame) -> tuple[DataFrame, bool]:
    """The distinct rows of df, and whether they lie where they lay in df.

    Repeats are found by a digest.  While few rows have any, only these are
    shuffled and all others stay in place; else whole rows are compared.
    """
    keyed = df.withColumn("_row", row_digest(df))
    counts = keyed.groupBy("_row").agg(F.count(F.lit(1)).alias("n"))
    repeated, few = broadcast_if_few(counts.where("n > 1").select("_row"))
    if not few:
        return df.distinct(), False
    single = keyed.join(repeated, "_row", "left_anti").drop("_row")
    return single.unionByName(keyed.join(repeated, "_row", "left_semi").drop("_row").distinct()), True


def silver_companies(df: DataFrame) -> DataFrame:
    return clean_companies(df).distinct()


def silver_company_industries(df: DataFrame) -> DataFrame:
    return clean_company_industries(df).distinct()


def silver_company_specialities(df: DataFrame) -> DataFrame:
    return clean_company_specialities(df).distinct()


def silver_employee_counts(df: DataFrame) -> DataFrame:
    return clean_employee_counts(df).distinct()


def silver_job_skills(df: DataFrame) -> DataFrame:
    return clean_job_skills(df).distinct()


def silver_benefits(df: DataFrame) -> DataFrame:
    return clean_benefits(df).distinct()


def silver_industries(df: DataFrame) -> DataFrame:
    return clean_industries(df).distinct()


def silver_job_industries(df: DataFrame) -> DataFrame:
    return clean_job_industries(df).distinct()


def silver_salaries(df: DataFrame) -> DataFrame:
    return clean_salaries(df).distinct()


def silver_skills(df: DataFrame) -> DataFrame:
    return clean_skills(df).distinct()


def silver_postings(df: DataFrame) -> DataFrame:
    return clean_postings(df).distinct()



# DuckDB reference SQL over the raw tables: an independent statement of each
# silver dataset that the tests compare with the Spark plans.
def _unquote_sql(c: str) -> str:
    return f"""COALESCE(NULLIF(regexp_extract({c}, '"([^"]+)"', 1), ''), {c})"""


MEDIAN_IMPUTED_SQL = (
    "CASE WHEN med_salary = 0 THEN CAST((max_salary + min_salary) * 0.5 AS DECIMAL(16,3)) "
    "ELSE CAST(med_salary AS DECIMAL(16,3)) END"
)

SILVER_COMPANIES_SQL = """
SELECT DISTINCT company_id, name, description,
  CASE WHEN state = '0' THEN '' ELSE state END AS state,
  CASE WHEN country = '0' THEN '' ELSE country END AS country,
  CASE WHEN city = '0' THEN '' ELSE city END AS city,
  CASE WHEN zip_code IS NULL OR zip_code = '0' THEN '' ELSE zip_code END AS zip_code,
  CASE WHEN address = '0' THEN '' ELSE address END AS address,
  url
FROM companies
"""

SILVER_COMPANY_INDUSTRIES_SQL = f"""
SELECT DISTINCT company_id, {_unquote_sql('industry')} AS industry FROM company_industries
"""

SILVER_COMPANY_SPECIALITIES_SQL = f"""
SELECT DISTINCT company_id, {_unquote_sql('speciality')} AS speciality FROM company_specialities
"""

SILVER_EMPLOYEE_COUNTS_SQL = """
SELECT DISTINCT company_id, employee_count, follower_count, time_recorded * 1000 AS time_recorded
FROM employee_counts
"""

SILVER_JOB_SKILLS_SQL = """
SELECT DISTINCT job_id, regexp_replace(skill_abr, '[\\r\\n]', '', 'g') AS skill_abr FROM job_skills
"""

SILVER_BENEFITS_SQL = "SELECT DISTINCT job_id, inferred, benefit_type FROM benefits"

SILVER_INDUSTRIES_SQL = f"""
SELECT DISTINCT industry_id, {_unquote_sql('industry_name')} AS industry_name FROM industries
"""

SILVER_JOB_INDUSTRIES_SQL = "SELECT DISTINCT job_id, industry_id FROM job_industries"

SILVER_SALARIES_SQL = f"""
SELECT DISTINCT salary_id, job_id, max_salary, {MEDIAN_IMPUTED_SQL} AS med_salary, min_salary,
  pay_period, currency, compensation_type
FROM salaries
"""

SILVER_SKILLS_SQL = "SELECT DISTINCT skill_abr, skill_name FROM skills"

SILVER_POSTINGS_COLUMNS_SQL = ", ".join(
    f"{MEDIAN_IMPUTED_SQL} AS med_salary" if c == "med_salary" else c for c in POSTINGS.names
)

SILVER_POSTINGS_SQL = f"""
SELECT DISTINCT {SILVER_POSTINGS_COLUMNS_SQL}
FROM postings
WHERE company_name IS NOT NULL AND company_name <> ''
"""

SILVER_SQL = {
    "silver_companies": SILVER_COMPANIES_SQL,
    "silver_company_industries": SILVER_COMPANY_INDUSTRIES_SQL,
    "silver_company_specialities": SILVER_COMPANY_SPECIALITIES_SQL,
    "silver_employee_counts": SILVER_EMPLOYEE_COUNTS_SQL,
    "silver_job_skills": SILVER_JOB_SKILLS_SQL,
    "silver_benefits": SILVER_BENEFITS_SQL,
    "silver_industries": SILVER_INDUSTRIES_SQL,
    "silver_job_industries": SILVER_JOB_INDUSTRIES_SQL,
    "silver_salaries": SILVER_SALARIES_SQL,
    "silver_skills": SILVER_SKILLS_SQL,
    "silver_postings": SILVER_POSTINGS_SQL,
}
