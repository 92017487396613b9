"""Streaming jobs: results after a stop and restart equal the batch results.

The tests land a table's rows as a sequence of files, run each job over the
first files, land the rest, and run it again from the same checkpoints.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hirelake.functions.weeks import week_start_of
from hirelake.operators.analysis import latest_snapshot
from hirelake.schemas import RAW_TABLES
from hirelake.sources.lake import with_week_column
from hirelake.sources.tables import RawTables
from hirelake.streaming import headcount, postings


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _land(df, landing, parts, which):
    numbered = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts)
    for i in which:
        numbered.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(landing)


def _run_twice(table_df, folder, start):
    landing = f"{folder}/landing"
    _land(table_df, landing, 4, range(0, 2))
    postings.await_all(start(landing))
    _land(table_df, landing, 4, range(2, 4))
    postings.await_all(start(landing))
    postings.await_all(start(landing))


def test_weekly_bronze_stream_each_row_once(spark, sf001, scratch):
    table = RawTables(spark, sf001)["postings"]

    def start(landing):
        return postings.start_weekly_bronze(spark, landing, f"{scratch}/weekly", f"{scratch}/quarantine", f"{scratch}/ck")

    _run_twice(table, scratch, start)
    weekly = spark.read.schema(with_week_column(RAW_TABLES["postings"].schema)).parquet(f"{scratch}/weekly")
    week = week_start_of(F.col("original_listed_time"))
    assert _rows(weekly) == _rows(table.withColumn("week_start", week).where(F.col("week_start").isNotNull()))
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    assert _rows(quarantine) == _rows(table.where(week.isNull()))


def test_weekly_counts_stream_counts_late_rows(spark, sf001, scratch):
    table = RawTables(spark, sf001)["postings"]

    def start(landing):
        return postings.start_weekly_counts(spark, landing, f"{scratch}/counts", f"{scratch}/ck")

    _run_twice(table, scratch, start)
    got = postings.read_weekly_counts(spark, f"{scratch}/counts")
    expected = (
        table.select(week_start_of(F.col("original_listed_time")).alias("week_start"), "job_id")
        .where(F.col("week_start").isNotNull())
        .groupBy("week_start")
        .agg(F.count(F.lit(1)).alias("postings"), F.count_distinct("job_id").alias("distinct_jobs"))
    )
    assert _rows(got) == _rows(expected)
    assert got.where(F.col("week_start") == F.lit(dt.date(2024, 1, 1))).count() == 1


def test_latest_headcount_stream(spark, sf001, scratch):
    table = RawTables(spark, sf001)["employee_counts"]

    def start(landing):
        return [headcount.start_latest_headcount(spark, landing, f"{scratch}/latest", f"{scratch}/ck")]

    _run_twice(table, scratch, start)
    assert _rows(headcount.read_latest_headcount(spark, f"{scratch}/latest")) == _rows(latest_snapshot(table))
