"""Forecasts of the jobs listed per location in the coming weeks.

The total of all locations is extrapolated along its trend over the last half
year.  Each location gets a share of it: its share of the jobs of the last
weeks, drawn towards its share of all time.  The fewer jobs a location had
lately, the more its history counts, so small locations do not swing between
nothing and too much.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.weeks import monday_of, week_number, week_start_of

WEEKS_AHEAD = 4
TREND_WEEKS = 26
RECENT_WEEKS = 13
# So many jobs of all locations, shared out by history, are added to those of the last weeks.
HISTORY_JOBS = 200


def trend(totals: list[float], ahead: int) -> list[float]:
    """The least-squares line through weekly totals, continued for `ahead` weeks and never below 0."""
    n = len(totals)
    middle, mean = (n - 1) / 2, sum(totals) / n
    spread = sum((x - middle) ** 2 for x in range(n))
    slope = sum((x - middle) * (y - mean) for x, y in enumerate(totals)) / spread if spread else 0.0
    return [max(0.0, mean + slope * (n + k - middle)) for k in range(ahead)]


def location_hiring_forecast(fact_postings: DataFrame, ahead: int = WEEKS_AHEAD) -> DataFrame:
    """Expected jobs per location in each of the weeks after the last one with jobs.

    A location's jobs in a week are its distinct job_ids first listed then; NULL
    is a location of its own.  Rows outside the calendar are left out.  Only
    the totals of the last half year, one number a week, reach the driver.
    """
    listed = F.col("original_listed_time")
    jobs = (
        fact_postings.where(week_start_of(listed).isNotNull())
        .groupBy("location", week_number(listed).alias("week"))
        .agg(F.count_distinct("job_id").alias("jobs"))
    )
    last = jobs.agg(F.max("week")).first()[0]
    if last is None:
        return fact_postings.sparkSession.createDataFrame([], "location string, week_start date, forecast_jobs double")
    lately = jobs.where(F.col("week") > last - TREND_WEEKS).groupBy("week").agg(F.sum("jobs"))
    totals = {week: float(n) for week, n in lately.collect()}
    first = min(totals)
    weekly = trend([totals.get(week, 0.0) for week in range(first, last + 1)], ahead)
    recent_total = sum(n for week, n in totals.items() if week > last - RECENT_WEEKS)
    all_time = jobs.agg(F.sum("jobs")).first()[0]
    recent = F.sum(F.when(F.col("week") > last - RECENT_WEEKS, F.col("jobs")).otherwise(0))
    share = (recent + F.sum("jobs") / all_time * HISTORY_JOBS) / (recent_total + HISTORY_JOBS)
    coming = F.array(*[F.struct(F.lit(last + 1 + k).alias("week"), F.lit(n).alias("total")) for k, n in enumerate(weekly)])
    return (
        jobs.groupBy("location")
        .agg(share.alias("share"))
        .select("location", "share", F.explode(coming).alias("c"))
        .select("location", monday_of(F.col("c.week")).alias("week_start"), (F.col("share") * F.col("c.total")).alias("forecast_jobs"))
    )
