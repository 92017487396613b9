"""Hiring-volume, headcount and data-quality analyses over the cleaned layers."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.weeks import week_start_of, week_start_sql
from hirelake.operators.silver import SILVER_EMPLOYEE_COUNTS_SQL, SILVER_POSTINGS_SQL, SILVER_SQL, row_digest


def weekly_hiring_volume(silver_postings: DataFrame) -> DataFrame:
    """Per week of first listing: posting rows, distinct jobs and distinct employers.

    Rows outside the calendar (NULL, zero, early or seconds-valued times) are
    left out; company ids NULL or 0 are not employers.
    """
    week = week_start_of(F.col("original_listed_time"))
    employer = F.when(F.col("company_id") != 0, F.col("company_id"))
    return (
        silver_postings.select(week.alias("week_start"), "job_id", employer.alias("employer"))
        .where(F.col("week_start").isNotNull())
        .groupBy("week_start")
        .agg(
            F.count(F.lit(1)).alias("postings"),
            F.count_distinct("job_id").alias("distinct_jobs"),
            F.count_distinct("employer").alias("distinct_companies"),
        )
        .orderBy("week_start")
    )


def remote_share_by_week(silver_postings: DataFrame) -> DataFrame:
    """Per week of first listing: postings, remote postings and the remote share."""
    week = week_start_of(F.col("original_listed_time"))
    return (
        silver_postings.select(week.alias("week_start"), "remote_allowed")
        .where(F.col("week_start").isNotNull())
        .groupBy("week_start")
        .agg(
            F.count(F.lit(1)).alias("postings"),
            F.count_if(F.col("remote_allowed") == 1).alias("remote_postings"),
        )
        .withColumn("remote_share", F.col("remote_postings") / F.col("postings"))
        .orderBy("week_start")
    )


def _latest() -> Column:
    """Max over (time, employees, followers): struct ordering puts NULL below
    every number, so it picks the latest record and breaks ties by the larger
    counts.  A partial aggregate, so a company with a large share of the
    snapshots is reduced map-side."""
    return F.max(F.struct("time_recorded", "employee_count", "follower_count"))


def latest_snapshot(counts: DataFrame) -> DataFrame:
    """Per company, the latest snapshot as company_id and the three snapshot columns."""
    return counts.groupBy("company_id").agg(_latest().alias("_s")).select(
        "company_id",
        F.col("_s.employee_count").alias("employee_count"),
        F.col("_s.follower_count").alias("follower_count"),
        F.col("_s.time_recorded").alias("time_recorded"),
    )


def company_latest_headcount(silver_employee_counts: DataFrame) -> DataFrame:
    """Latest employee and follower counts per company, with its number of snapshots."""
    return silver_employee_counts.groupBy("company_id").agg(
        _latest().alias("_s"), F.count_distinct("time_recorded").alias("snapshots")
    ).select(
        "company_id",
        F.col("_s.employee_count").alias("employee_count"),
        F.col("_s.follower_count").alias("follower_count"),
        F.col("_s.time_recorded").alias("time_recorded"),
        "snapshots",
    )


def dedup_audit(cleaned: dict[str, DataFrame]) -> DataFrame:
    """Rows before and after exact-repeat removal, per cleaned dataset, in one plan.

    Each dataset is grouped once by a digest of the whole row: the group count
    is the row count after removal and the sum of group sizes the count before.
    """
    parts = []
    for name, df in cleaned.items():
        groups = df.groupBy(row_digest(df)).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            groups.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_before"),
                F.count(F.lit(1)).alias("rows_after"),
            ).select(
                F.lit(name).alias("table_name"),
                "rows_before",
                "rows_after",
                (F.col("rows_before") - F.col("rows_after")).alias("removed"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cleaned_inputs(source: Callable[[str], DataFrame], cleaners: dict) -> dict[str, DataFrame]:
    return {name: clean(source(table)) for name, (table, clean) in cleaners.items()}


# DuckDB reference SQL over the raw tables.
WEEKLY_HIRING_VOLUME_SQL = f"""
WITH s AS ({SILVER_POSTINGS_SQL}),
w AS (
  SELECT {week_start_sql('original_listed_time')} AS week_start, job_id,
    CASE WHEN company_id <> 0 THEN company_id END AS employer
  FROM s
)
SELECT week_start, COUNT(*) AS postings, COUNT(DISTINCT job_id) AS distinct_jobs,
  COUNT(DISTINCT employer) AS distinct_companies
FROM w WHERE week_start IS NOT NULL GROUP BY week_start ORDER BY week_start
"""

REMOTE_SHARE_BY_WEEK_SQL = f"""
WITH s AS ({SILVER_POSTINGS_SQL}),
w AS (SELECT {week_start_sql('original_listed_time')} AS week_start, remote_allowed FROM s)
SELECT week_start, COUNT(*) AS postings, COUNT(*) FILTER (WHERE remote_allowed = 1) AS remote_postings,
  CAST(COUNT(*) FILTER (WHERE remote_allowed = 1) AS DOUBLE) / COUNT(*) AS remote_share
FROM w WHERE week_start IS NOT NULL GROUP BY week_start ORDER BY week_start
"""

COMPANY_LATEST_HEADCOUNT_SQL = f"""
WITH s AS ({SILVER_EMPLOYEE_COUNTS_SQL}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY time_recorded DESC NULLS LAST,
    employee_count DESC NULLS LAST, follower_count DESC NULLS LAST) AS rn
  FROM s
),
n AS (SELECT company_id, COUNT(DISTINCT time_recorded) AS snapshots FROM s GROUP BY company_id)
SELECT r.company_id, r.employee_count, r.follower_count, r.time_recorded, n.snapshots
FROM r JOIN n ON r.company_id IS NOT DISTINCT FROM n.company_id
WHERE r.rn = 1
"""


def _audit_row_sql(name: str, silver_sql: str) -> str:
    cleaned = silver_sql.replace("SELECT DISTINCT", "SELECT", 1)
    return (
        f"SELECT '{name}' AS table_name, (SELECT COUNT(*) FROM ({cleaned}) c) AS rows_before, "
        f"(SELECT COUNT(*) FROM ({silver_sql}) d) AS rows_after"
    )


DEDUP_AUDIT_SQL = (
    "SELECT table_name, rows_before, rows_after, rows_before - rows_after AS removed FROM (\n"
    + "\nUNION ALL\n".join(_audit_row_sql(n, q) for n, q in SILVER_SQL.items())
    + "\n) a"
)
