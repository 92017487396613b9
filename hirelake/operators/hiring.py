"""Hiring set against the size of employers, and jobs open over time.

Both analyses count distinct jobs, so they take gold postings with or without
exact repeats.  They reduce their inputs to one row per company or job and week
before anything is ordered, so the work per key is bounded by the calendar,
not by how much one company posts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.weeks import MS_PER_WEEK, mondays, monday_of, week_number, week_start_of, week_start_sql
from hirelake.operators.gold import DIM_EMPLOYEE_COUNTS_SQL, FACT_POSTINGS_SQL


def as_of_week(left: DataFrame, right: DataFrame, key: str, week: str, known: str) -> DataFrame:
    """As-of join by week: `left` with the value of `known` of the latest row of `right` up to its week.

    Both sides hold one row per key and week.  Rows without an earlier value get NULL.
    """
    values = [F.first(c, ignorenulls=True).alias(c) for c in left.columns if c not in (key, week)]
    both = left.withColumn("_left", F.lit(True)).unionByName(right.select(key, week, known), allowMissingColumns=True)
    merged = both.groupBy(key, week).agg(*values, F.max("_left").alias("_left"), F.first(known, ignorenulls=True).alias(known))
    so_far = Window.partitionBy(key).orderBy(week).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return merged.withColumn(known, F.last(known, ignorenulls=True).over(so_far)).where("_left").drop("_left")


def hiring_by_headcount(fact_postings: DataFrame, dim_employee_counts: DataFrame) -> DataFrame:
    """Distinct jobs per company and week of first listing, beside the headcount known by the end of that week.

    Only headcounts above 0 count, however old; of several at one time, the
    greatest.  Postings without a company or outside the calendar are left out.
    """
    listed = F.col("original_listed_time")
    posted = fact_postings.where(week_start_of(listed).isNotNull() & (F.col("company_id") != 0))
    jobs = posted.groupBy("company_id", week_number(listed).alias("week")).agg(F.count_distinct("job_id").alias("jobs"))
    snapshots = (
        dim_employee_counts.where((F.col("employee_count") > 0) & F.col("time_recorded").isNotNull())
        .groupBy("company_id", week_number(F.col("time_recorded")).alias("week"))
        .agg(F.max(F.struct("time_recorded", "employee_count")).alias("snapshot"))
    )
    employees = F.col("snapshot.employee_count")
    return as_of_week(jobs, snapshots, "company_id", "week", "snapshot").select(
        "company_id",
        monday_of(F.col("week")).alias("week_start"),
        "jobs",
        employees.alias("employee_count"),
        (100 * F.col("jobs") / employees).alias("jobs_per_100_employees"),
    )


def _given(time: str) -> Column:
    """A time in milliseconds; 0 means that it is missing."""
    return F.nullif(F.col(time), F.lit(0))


def open_jobs_by_week(fact_postings: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Jobs open and jobs listed in each week from first to last.

    A posting is open from its listing until it closes or, without a closing
    time, expires; without either it stays open.  The weeks of all postings of
    a job are merged, and each merged span adds one where it starts and takes one
    away after it ends, so a job that never closes costs no more than any other.
    """
    weeks = mondays(first, last)
    low, high = ((day - dt.date(1970, 1, 1)).days // 7 + 1 for day in (weeks[0], weeks[-1]))
    listed, end = _given("listed_time"), F.coalesce(_given("closed_time"), _given("expiry"))
    times = fact_postings.select("job_id", listed.alias("listed"), end.alias("end")).where("listed is not null")
    begins = F.greatest(week_number(F.col("listed")), F.lit(low))
    ends = F.least(F.coalesce(week_number(F.col("end") - 1), F.lit(high)), F.lit(high))
    spans = (
        times.where("end is null or end > listed")
        .select("job_id", begins.alias("begins"), ends.alias("ends"))
        .where("begins <= ends")
        .groupBy("job_id", "begins")
        .agg(F.max("ends").alias("ends"))
    )
    earlier = Window.partitionBy("job_id").orderBy("begins").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("ends").over(earlier), F.lit(low - 1))
    added = spans.withColumn("begins", F.greatest("begins", covered + 1)).where("begins <= ends")
    changes = added.select(
        F.explode(F.array(F.struct(F.col("begins").alias("week"), F.lit(1).alias("n")), F.struct((F.col("ends") + 1).alias("week"), F.lit(-1).alias("n")))).alias("c")
    )
    by_week = changes.groupBy("c.week").agg(F.sum("c.n").alias("change"))
    new = times.groupBy(week_number(F.col("listed")).alias("week")).agg(F.count_distinct("job_id").alias("listed_jobs"))
    calendar = fact_postings.sparkSession.createDataFrame([(low + i, day) for i, day in enumerate(weeks)], "week bigint, week_start date")
    # The calendar has one row per week, so its running total is small.
    so_far = F.sum(F.coalesce("change", F.lit(0))).over(Window.orderBy("week"))
    return (
        calendar.join(by_week, "week", "left")
        .join(new, "week", "left")
        .select("week_start", so_far.alias("open_jobs"), F.coalesce("listed_jobs", F.lit(0)).alias("listed_jobs"))
    )


# DuckDB reference SQL over the raw tables.
HIRING_BY_HEADCOUNT_SQL = f"""
WITH jobs AS (
  SELECT company_id, {week_start_sql('original_listed_time')} AS week_start, COUNT(DISTINCT job_id) AS jobs
  FROM ({FACT_POSTINGS_SQL}) p WHERE company_id <> 0 GROUP BY 1, 2
),
known AS (
  SELECT j.company_id, j.week_start, MAX({{'t': e.time_recorded, 'n': e.employee_count}}).n AS employee_count
  FROM jobs j JOIN ({DIM_EMPLOYEE_COUNTS_SQL}) e
    ON e.company_id = j.company_id AND e.employee_count > 0
    AND e.time_recorded < epoch_ms(CAST(j.week_start AS TIMESTAMP)) + {MS_PER_WEEK}
  GROUP BY 1, 2
)
SELECT company_id, week_start, jobs, employee_count, 100 * jobs / employee_count AS jobs_per_100_employees
FROM jobs LEFT JOIN known USING (company_id, week_start) WHERE week_start IS NOT NULL
"""

OPEN_JOBS_BY_WEEK_SQL = f"""
WITH weeks AS (
  SELECT CAST(range AS DATE) AS week_start, epoch_ms(range) AS low, epoch_ms(range) + {MS_PER_WEEK} AS high
  FROM range(TIMESTAMP '2023-01-02', TIMESTAMP '2024-12-30', INTERVAL 7 DAY)
),
spans AS (
  SELECT job_id, listed_time AS listed, COALESCE(NULLIF(closed_time, 0), NULLIF(expiry, 0)) AS ended
  FROM ({FACT_POSTINGS_SQL}) p WHERE listed_time <> 0
)
SELECT week_start,
  (SELECT COUNT(DISTINCT job_id) FROM spans
   WHERE listed < high AND (ended IS NULL OR ended > low AND ended > listed)) AS open_jobs,
  (SELECT COUNT(DISTINCT job_id) FROM spans WHERE listed >= low AND listed < high) AS listed_jobs
FROM weeks
"""
