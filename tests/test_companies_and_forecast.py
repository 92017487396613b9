"""Company profiles, repaired company ids and hiring forecasts.  Rows are made up unless read from tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from reference import assert_same_rows

from hirelake.functions.weeks import MS_PER_WEEK, CALENDAR_START_MS, week_number
from hirelake.operators.companies import COMPANY_ID_REPAIR_SQL, company_profile, repaired_postings
from hirelake.operators.forecast import location_hiring_forecast, trend
from hirelake.plans import jobs


def test_profiles_gather_each_company_once(spark):
    frame = spark.createDataFrame
    inputs = [
        frame([(1, "A", 3), (2, None, None)], "company_id long, name string, company_size int"),
        frame([(1, 5, "b"), (1, 6, "B"), (1, 7, "b"), (9, 1, "x")], "company_id long, industry_id long, industry_name string"),
        frame([(1, "z"), (1, ""), (1, "é"), (1, "z")], "company_id long, speciality string"),
        frame([(1, 10, 5, 100), (1, 20, 6, 200), (3, 1, 1, 1)], "company_id long, employee_count int, follower_count long, time_recorded long"),
        frame([(1, 1), (2, 1), (2, 1), (5, None)], "job_id long, company_id long"),
    ]
    expected = [(1, "A", 3, ["B", "b"], ["", "z", "é"], 20, 6, 2), (2, None, None, [], [], None, None, 0)]
    assert sorted(map(tuple, company_profile(*inputs).collect())) == expected
    assert sorted(map(tuple, company_profile(inputs[0], *[i.union(i) for i in inputs[1:]]).collect())) == expected


def test_every_company_has_a_stored_profile(spark, odd):
    rows = jobs.company_profile(spark, odd)
    assert rows.count() == spark.read.parquet(f"{odd}/companies.parquet").select("company_id").distinct().count()


def test_company_ids_match_the_reference(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same_rows(jobs.company_id_repair(spark, folder), COMPANY_ID_REPAIR_SQL, folder)


def test_ambiguous_names_are_never_guessed(spark):
    companies = spark.createDataFrame([(1, "Acme"), (1, "Acme Inc"), (2, "Twin"), (3, "twin "), (4, "Café")], "company_id long, name string")
    rows = [(1, " ACME inc", None), (2, "Twin", 77), (3, "Cafe", 78), (4, "café", 79), (5, "Acme", 2), (6, None, None), (6, None, None)]
    postings = spark.createDataFrame([(*r, "text") for r in rows], "job_id long, company_name string, company_id long, description string")
    repaired = repaired_postings(postings, companies)
    assert repaired.columns == postings.columns
    assert sorted((r.job_id, r.company_id or 0) for r in repaired.collect()) == [(1, 1), (2, 77), (3, 78), (4, 4), (5, 2), (6, 0), (6, 0)]


def test_trend_continues_a_line():
    assert trend([1.0, 2.0, 3.0], 2) == [4.0, 5.0]
    assert trend([9.0, 4.0, 0.0], 2) == [0.0, 0.0] and trend([5.0], 1) == [5.0]


def test_forecasts_stay_near_what_came(spark, data_root):
    week = week_number(F.col("original_listed_time"))
    postings = spark.read.parquet(f"{data_root}/sf0.1/postings.parquet").where(
        (F.col("original_listed_time") >= CALENDAR_START_MS) & (F.col("company_name") != "")
    )
    rows = postings.select("job_id", "location", "original_listed_time", week.alias("week")).distinct().persist()
    first = CALENDAR_START_MS // MS_PER_WEEK + 1
    for last in range(first + 27, first + 99, 12):
        forecast = location_hiring_forecast(rows.where(F.col("week") <= last))
        expected, least, n = forecast.agg(F.sum("forecast_jobs"), F.min("forecast_jobs"), F.count("*")).first()
        known = rows.where(F.col("week") <= last).select("location").distinct().count()
        came = rows.where(F.col("week").between(last + 1, last + 4)).select("location", "week", "job_id").distinct().count()
        assert n == 4 * known and least >= 0
        assert abs(expected - came) <= 0.1 * came + 4 * math.sqrt(came + 1), (last, expected, came)
    assert location_hiring_forecast(rows.limit(0)).collect() == []
    rows.unpersist()
