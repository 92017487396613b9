"""Company profiles for serving, and company ids for postings that lack a known one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.text import normalise_name
from hirelake.operators.analysis import latest_snapshot


def company_profile(
    companies: DataFrame,
    dim_company_industries: DataFrame,
    dim_company_specialities: DataFrame,
    dim_employee_counts: DataFrame,
    fact_postings: DataFrame,
) -> DataFrame:
    """One row per company: its profile, sorted lists of industries and specialities, headcount and jobs.

    `companies` has one row per company_id.  Every other input is reduced to one
    row per company before it is joined, so exact repeats change nothing and a
    large company costs no more than a small one.  Companies without entries have
    empty lists, no headcount and 0 jobs.
    """

    def listed(table: DataFrame, column: str, name: str) -> DataFrame:
        return table.groupBy("company_id").agg(F.array_sort(F.collect_set(column)).alias(name))

    nothing = F.array().cast("array<string>")
    jobs = fact_postings.groupBy("company_id").agg(F.count_distinct("job_id").alias("jobs"))
    return (
        companies.select("company_id", "name", "company_size")
        .join(listed(dim_company_industries, "industry_name", "industries"), "company_id", "left")
        .join(listed(dim_company_specialities, "speciality", "specialities"), "company_id", "left")
        .join(latest_snapshot(dim_employee_counts), "company_id", "left")
        .join(jobs, "company_id", "left")
        .select(
            "company_id",
            "name",
            "company_size",
            F.coalesce("industries", nothing).alias("industries"),
            F.coalesce("specialities", nothing).alias("specialities"),
            "employee_count",
            "follower_count",
            F.coalesce("jobs", F.lit(0)).alias("jobs"),
        )
    )


def match_companies(fact_postings: DataFrame, companies: DataFrame) -> DataFrame:
    """Gold postings with `unknown`, `matches` and `resolved_company_id`.

    A posting is unknown if it has no company_id or one that `companies` lacks.
    `matches` counts the companies of its name, ignoring case and white space;
    only a single match resolves it.  Unknown ids and the names of their
    postings are found on narrow columns first, and are few: Spark broadcasts them
    after measuring them, and the postings themselves are not shuffled.
    """
    ids = companies.select("company_id").distinct()
    posted = fact_postings.select("company_id", normalise_name(F.col("company_name")).alias("_name"))
    strange = posted.select("company_id").where("company_id is not null").distinct().join(ids, "company_id", "left_anti")
    wanted = (
        posted.join(strange.withColumn("_strange", F.lit(True)), "company_id", "left")
        .where("_strange or company_id is null")
        .select("_name")
        .where("_name is not null")
        .distinct()
    )
    holders = (
        companies.select("company_id", normalise_name(F.col("name")).alias("_name"))
        .join(wanted, "_name", "left_semi")
        .groupBy("_name")
        .agg(F.count_distinct("company_id").alias("_holders"), F.min("company_id").alias("_holder"))
    )
    unknown = F.col("company_id").isNull() | F.col("_strange").isNotNull()
    flagged = fact_postings.join(strange.withColumn("_strange", F.lit(True)), "company_id", "left").withColumn("unknown", unknown)
    named = flagged.withColumn("_name", F.when(F.col("unknown"), normalise_name(F.col("company_name"))))
    return named.join(holders, "_name", "left").select(
        *fact_postings.columns,
        "unknown",
        F.coalesce("_holders", F.lit(0)).alias("matches"),
        F.when(F.col("_holders") == 1, F.col("_holder")).alias("resolved_company_id"),
    )


def repaired_postings(fact_postings: DataFrame, companies: DataFrame) -> DataFrame:
    """Gold postings with each resolved company_id in place of the old one, all else unchanged."""
    found = match_companies(fact_postings, companies)
    return found.withColumn("company_id", F.coalesce("resolved_company_id", "company_id")).select(*fact_postings.columns)


def company_id_report(fact_postings: DataFrame, companies: DataFrame) -> DataFrame:
    """The distinct unknown job_id, company_name and company_id, with their matches."""
    narrow = fact_postings.select("job_id", "company_name", "company_id").distinct()
    return match_companies(narrow, companies).where("unknown").drop("unknown")


# DuckDB reference SQL over the raw tables; names are compared in lower case with single spaces.
_NAME = "NULLIF(trim(regexp_replace(lower({}), '\\s+', ' ', 'g')), '')"
COMPANY_ID_REPAIR_SQL = f"""
WITH unknown AS (
  SELECT DISTINCT job_id, company_name, company_id FROM postings
  WHERE company_name <> '' AND (company_id IS NULL OR company_id NOT IN (SELECT company_id FROM companies))
),
holders AS (
  SELECT {_NAME.format('name')} AS name, COUNT(DISTINCT company_id) AS n, MIN(company_id) AS id FROM companies GROUP BY 1
)
SELECT u.job_id, u.company_name, u.company_id, COALESCE(h.n, 0) AS matches, CASE WHEN h.n = 1 THEN h.id END AS resolved_company_id
FROM unknown u LEFT JOIN holders h ON h.name = {_NAME.format('u.company_name')}
"""
