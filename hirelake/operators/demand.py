"""Shifts in hiring between two quarters a year apart."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.weeks import parse_monday, week_start_of, week_start_sql
from hirelake.operators.gold import DIM_JOB_INDUSTRIES_SQL, DIM_JOB_SKILLS_SQL, FACT_POSTINGS_SQL

PERIOD_WEEKS = 13
WEEKS_BETWEEN = 52


def demand_shifts(
    fact_postings: DataFrame, dim_job_skills: DataFrame, dim_job_industries: DataFrame, last: str | dt.date
) -> DataFrame:
    """Jobs per skill, industry, location and experience level in 13 weeks and in the same weeks a year before.

    The later period ends with the week `last`.  Shares are of all distinct
    jobs of a period, and z_score is how many standard errors apart they are.
    Jobs without skill or industry rows count in the totals only.
    """
    end = parse_monday(last)
    week, year = week_start_of(F.col("original_listed_time")), dt.timedelta(weeks=WEEKS_BETWEEN)
    start = end - dt.timedelta(weeks=PERIOD_WEEKS - 1)
    now = F.when(week.between(start, end), True).when(week.between(start - year, end - year), False)
    fields = ("job_id", "location", "formatted_experience_level")
    posted = fact_postings.select(*fields, now.alias("now")).where("now is not null").distinct()
    jobs = posted.select("job_id", "now").distinct()
    count = lambda period: F.count_distinct(F.when(period, F.col("job_id")))
    before, later = count(~F.col("now")), count(F.col("now"))
    all_before, all_now = jobs.agg(before, later).first()

    def valued(dimension: str, rows: DataFrame, column: str) -> DataFrame:
        return rows.select(F.lit(dimension).alias("dimension"), F.col(column).alias("value"), "job_id", "now")

    values = [
        valued("skill", jobs.join(dim_job_skills, "job_id"), "skill_name"),
        valued("industry", jobs.join(dim_job_industries, "job_id"), "industry_name"),
        valued("location", posted, "location"),
        valued("experience_level", posted, "formatted_experience_level"),
    ]
    b, n = F.col("jobs_before"), F.col("jobs_now")
    both = (b + n) / F.nullif(F.lit(all_before + all_now), F.lit(0))
    spread = F.lit(1.0) / F.nullif(F.lit(all_before), F.lit(0)) + F.lit(1.0) / F.nullif(F.lit(all_now), F.lit(0))
    return (
        reduce(DataFrame.unionByName, values)
        .groupBy("dimension", "value")
        .agg(before.alias("jobs_before"), later.alias("jobs_now"))
        .withColumn("share_before", F.try_divide(b, F.lit(all_before)))
        .withColumn("share_now", F.try_divide(n, F.lit(all_now)))
        .withColumn("z_score", F.try_divide(F.col("share_now") - F.col("share_before"), F.sqrt(both * (1 - both) * spread)))
    )


# DuckDB reference SQL over the raw tables, for the 13 weeks up to 2024-12-23.
DEMAND_SHIFTS_SQL = f"""
WITH posted AS (
  SELECT job_id, location, formatted_experience_level AS level, {week_start_sql('original_listed_time')} AS week
  FROM ({FACT_POSTINGS_SQL}) p
),
jobs AS (
  SELECT *, week >= DATE '2024-09-30' AS now FROM posted
  WHERE week BETWEEN DATE '2024-09-30' AND DATE '2024-12-23' OR week BETWEEN DATE '2023-10-02' AND DATE '2023-12-25'
),
totals AS (
  SELECT COUNT(DISTINCT job_id) FILTER (NOT now) AS b_all, COUNT(DISTINCT job_id) FILTER (now) AS n_all FROM jobs
),
valued AS (
  SELECT 'skill' AS dimension, skill_name AS value, job_id, now FROM jobs JOIN ({DIM_JOB_SKILLS_SQL}) s USING (job_id)
  UNION ALL SELECT 'industry', industry_name, job_id, now FROM jobs JOIN ({DIM_JOB_INDUSTRIES_SQL}) i USING (job_id)
  UNION ALL SELECT 'location', location, job_id, now FROM jobs
  UNION ALL SELECT 'experience_level', level, job_id, now FROM jobs
),
counts AS (
  SELECT dimension, value, COUNT(DISTINCT job_id) FILTER (NOT now) AS b, COUNT(DISTINCT job_id) FILTER (now) AS n
  FROM valued GROUP BY 1, 2
)
SELECT dimension, value, b AS jobs_before, n AS jobs_now, b / NULLIF(b_all, 0) AS share_before, n / NULLIF(n_all, 0) AS share_now,
  (n / NULLIF(n_all, 0) - b / NULLIF(b_all, 0)) / NULLIF(sqrt(
    ((b + n) / (b_all + n_all)) * (1 - (b + n) / (b_all + n_all)) * (1 / NULLIF(b_all, 0) + 1 / NULLIF(n_all, 0))), 0) AS z_score
FROM counts, totals
"""
