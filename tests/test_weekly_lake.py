"""Week-partitioned datasets: replacement of only the given weeks, clearing of
emptied weeks, idempotent reruns, and backfills equal to single-week runs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hirelake import session
from hirelake.operators import bronze as b
from hirelake.operators import silver
from hirelake.plans import layers
from hirelake.schemas import RAW_TABLES
from hirelake.sources.lake import Lake
from hirelake.sources.tables import RawTables

A, B, C = dt.date(2024, 1, 1), dt.date(2024, 1, 8), dt.date(2024, 1, 15)
SCHEMA = RAW_TABLES["postings"].schema


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_rerun_with_no_rows_clears_only_that_week(spark, sf001, scratch):
    raw, lake = RawTables(spark, sf001), Lake(spark, scratch)
    both = b.extract_weeks(raw["postings"], "postings", A, B)
    lake.write_weeks("p", both, [A, B])
    week_b = _rows(lake.read_weeks("p", SCHEMA, B))
    lake.write_weeks("p", both.limit(0), [A])
    assert _rows(lake.read_weeks("p", SCHEMA)) == week_b
    assert lake.read_weeks("p", SCHEMA, A).count() == 0
    lake.write_weeks("p", b.extract_week(raw["postings"], "postings", A), [A])
    lake.write_weeks("p", b.extract_week(raw["postings"], "postings", A), [A])
    assert _rows(lake.read_weeks("p", SCHEMA)) == _rows(both)


def test_rewrite_leaves_other_weeks_untouched(spark, sf001, scratch):
    raw, lake = RawTables(spark, sf001), Lake(spark, scratch)
    lake.write_weeks("p", b.extract_weeks(raw["postings"], "postings", A, C), [A, B, C])
    before_c = _rows(lake.read_weeks("p", SCHEMA, C))
    lake.write_weeks("p", b.extract_week(raw["postings"], "postings", B).where(F.col("job_id") % 2 == 0), [B])
    assert _rows(lake.read_weeks("p", SCHEMA, C)) == before_c


def test_missing_week_or_dataset_is_an_error(spark, sf001, scratch):
    raw, lake = RawTables(spark, sf001), Lake(spark, scratch)
    with pytest.raises(Exception):
        lake.read_weeks("never_written", SCHEMA).collect()
    lake.write_weeks("p", b.extract_week(raw["postings"], "postings", A), [A])
    with pytest.raises(Exception):
        lake.read_weeks("p", SCHEMA, dt.date(2030, 1, 7)).collect()
    with pytest.raises(ValueError):
        lake.read_weeks("p", SCHEMA, "2024-01-02")


def test_weeks_are_disjoint_and_cover_the_calendar(spark, sf001):
    postings = RawTables(spark, sf001)["postings"]
    weekly = b.extract_weeks(postings, "postings", dt.date(2023, 1, 2), dt.date(2030, 12, 30))
    in_calendar = postings.where(F.col("original_listed_time") >= 1672617600000)
    assert weekly.count() == in_calendar.count()
    single = b.extract_week(postings, "postings", A)
    assert _rows(single) == _rows(weekly.where(F.col("week_start") == F.lit(A)))


def test_malformed_week_never_loads_everything(spark, sf001):
    postings = RawTables(spark, sf001)["postings"]
    with pytest.raises(ValueError):
        b.extract_week(postings, "postings", "2024-1-1x")
    assert b.extract_week(postings, "postings", None).columns == RAW_TABLES["postings"].names


def test_seven_days_make_a_week(spark, sf001):
    postings = RawTables(spark, sf001)["postings"]
    days = [b.extract_day(postings, "postings", A + dt.timedelta(days=i)).drop("day") for i in range(7)]
    union = days[0]
    for d in days[1:]:
        union = union.unionByName(d)
    assert _rows(union) == _rows(b.extract_week(postings, "postings", A).drop("week_start"))


def test_backfill_equals_single_week_runs(spark, sf001, tmp_path):
    raw = RawTables(spark, sf001)
    whole = Lake(spark, str(tmp_path / "whole"))
    layers.week_backfill(raw, whole, A, C)
    single = Lake(spark, str(tmp_path / "single"))
    for week in (A, B, C):
        for table in ("postings", "employee_counts"):
            layers.refresh_week(raw, single, table, week)
    for dataset in [d for t in ("postings", "employee_counts") for d in layers.WEEKLY_DATASETS[t]]:
        got = spark.read.parquet(whole.path("weekly", dataset))
        expected = spark.read.parquet(single.path("weekly", dataset))
        assert _rows(got) == _rows(expected), dataset


def test_weekly_silver_times_multiplied_once(spark, sf001, scratch):
    raw, lake = RawTables(spark, sf001), Lake(spark, scratch)
    layers.refresh_week(raw, lake, "employee_counts", A)
    layers.refresh_week(raw, lake, "employee_counts", A)
    gold = spark.read.parquet(lake.path("weekly", "gold_employee_counts"))
    low, high = 1704067200000, 1704671999999
    assert gold.where((F.col("time_recorded") < low) | (F.col("time_recorded") > high)).count() == 0


def test_backfill_resumes_after_a_failure_and_starts_afresh_once_finished(spark, sf001, tmp_path, monkeypatch):
    raw = RawTables(spark, sf001)
    first, last = dt.date(2024, 1, 1), dt.date(2024, 3, 25)
    one_run, resumed = Lake(spark, str(tmp_path / "one")), Lake(spark, str(tmp_path / "resumed"))
    layers.week_backfill(raw, one_run, first, last)
    refresh, begun = layers.refresh_weeks, []

    def cut_off(raw, lake, table, start, end):
        begun.append(start)
        if start == dt.date(2024, 1, 29) and begun.count(start) <= 2:
            half = b.extract_week(raw["postings"], "postings", start).where(F.col("job_id") % 2 == 0)
            lake.write_weeks("bronze_postings", half, [start])
            raise RuntimeError("cut off")
        return refresh(raw, lake, table, start, end)

    monkeypatch.setattr(layers, "refresh_weeks", cut_off)
    with pytest.raises(RuntimeError):
        layers.week_backfill(raw, resumed, first, last, chunk_weeks=4, progress="bf")
    report = layers.week_backfill(raw, resumed, first, last, chunk_weeks=4, progress="bf")
    assert begun.count(first) == 2  # once per table: the finished chunk was not done again
    for dataset in [d for t in ("postings", "employee_counts") for d in layers.WEEKLY_DATASETS[t]]:
        got = spark.read.parquet(resumed.path("weekly", dataset))
        assert _rows(got) == _rows(spark.read.parquet(one_run.path("weekly", dataset))), dataset
    assert report.count() == 6 * 13
    layers.week_backfill(raw, resumed, first, last, chunk_weeks=4, progress="bf")
    assert begun.count(first) == 4


def test_empty_weeks_are_stored_and_whole_writes_clear_the_rest(spark, tmp_path):
    lake, weeks = Lake(spark, str(tmp_path)), [dt.date(2024, 1, 1), dt.date(2024, 1, 8)]
    schema = "id bigint, week_start date"
    rows = spark.createDataFrame([(1, weeks[0]), (2, None)], schema)
    lake.write_weeks("t", rows, weeks)
    data_schema = spark.createDataFrame([], "id bigint").schema
    assert lake.read_weeks("t", data_schema, weeks[1]).count() == 0
    with pytest.raises(Exception):
        lake.read_weeks("t", data_schema, dt.date(2024, 1, 15)).count()
    lake.write_weeks("t", rows.where("id = 1").withColumn("week_start", F.lit(weeks[1])), weeks, whole=True)
    assert [tuple(r) for r in lake.read_weeks("t", data_schema).collect()] == [(1, weeks[1])]


def test_full_extract_with_a_week_stores_that_week(spark, sf001):
    from hirelake.plans import jobs

    assert _rows(jobs.bronze_postings_full(spark, sf001, "2024-01-01")) == _rows(jobs.bronze_postings_week(spark, sf001))
    with pytest.raises(ValueError):
        jobs.bronze_postings_full(spark, sf001, "2024-01-03")


@pytest.mark.parametrize("most", [10, 0])
def test_only_repeated_rows_leave_their_place(spark, monkeypatch, most):
    monkeypatch.setattr(session, "MOST_BROADCAST", most)
    rows = [(i % 40, None if i % 40 == 3 else f"text {i % 40}") for i in range(43)] + [(3, ""), (None, None), (None, None)]
    df = spark.createDataFrame(rows, "id long, text string").repartition(4, "id")
    kept, in_place = silver.without_repeats(df)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(set(rows), key=str)
    assert in_place == (most > 0)
    if in_place:
        before, after = (
            {r.id: r.part for r in d.where("id > 3").withColumn("part", F.spark_partition_id()).collect()} for d in (df, kept)
        )
        assert before == after
