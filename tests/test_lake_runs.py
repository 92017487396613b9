"""A lasting lake: scheduled runs, its write log and deliveries that come late."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from reference import assert_same_rows

from hirelake.__main__ import main
from hirelake.functions.weeks import mondays, week_start_of
from hirelake.operators.marts import MART_INPUTS
from hirelake.plans import jobs, lake_runs, layers
from hirelake.sources.lake import Lake
from hirelake.sources.tables import RawTables

FIRST, SECOND, THIRD = mondays(dt.date(2024, 1, 1), dt.date(2024, 1, 15))


def _files(lake: Lake, dataset: str) -> dict[str, set[str]]:
    """File names by week folder."""
    root = lake.path("weekly", dataset)
    return {week: set(os.listdir(f"{root}/{week}")) for week in os.listdir(root) if week.startswith("week_start=")}


def _rows(df) -> Counter:
    return Counter(map(repr, df.select(sorted(df.columns)).collect()))


def _stored(lake: Lake) -> dict[str, Counter]:
    return {d: _rows(lake.spark.read.parquet(lake.path("weekly", d))) for d in layers.WEEKLY_DATASETS["postings"]}


def test_runs_replace_their_weeks_and_log_every_write(spark, odd, tmp_path):
    raw, lake = RawTables(spark, odd), Lake(spark, str(tmp_path))
    lake_runs.scheduled_run(raw, lake, FIRST, SECOND)
    files, static = _files(lake, "gold_postings"), _rows(lake.read("gold", "dim_job_skills"))
    log = lake_runs.scheduled_run(raw, lake, SECOND, THIRD)
    assert _files(lake, "gold_postings")[f"week_start={FIRST}"] == files[f"week_start={FIRST}"]
    assert _rows(lake.read("gold", "dim_job_skills")) == static
    rows = log.collect()
    assert Counter(r.run for r in rows) == {1: 25 + 12 + 7, 2: 25 + 12 + 7}
    assert len({(r.run, r.layer, r.table_name, r.week_start) for r in rows}) == len(rows)
    for r in rows:
        if r.week_start is None and r.run == 2:
            stored = lake.read(r.layer, r.table_name)
            assert (stored.count(), ",".join(stored.columns)) == (r.rows, r.columns)
    gold = lake.read_weeks("gold_postings", layers.GOLD_POSTINGS_SCHEMA)
    assert {r.week_start for r in rows if r.table_name == "fact_postings"} == {FIRST, SECOND, THIRD}
    logged = {r.week_start: r for r in rows if r.run == 2 and r.table_name == "fact_postings"}
    assert logged[THIRD].rows == gold.where(F.col("week_start") == THIRD).count()
    assert logged[THIRD].columns == ",".join(layers.GOLD_POSTINGS_SCHEMA.names)
    jobs_posted = gold.select("company_name").groupBy("company_name").count().agg(F.max("count")).first()[0]
    assert lake.read("mart", "top_companies_hiring").agg(F.max("num_postings")).first()[0] == jobs_posted
    assert {r.table_name for r in rows if r.layer == "mart"} == set(MART_INPUTS)


def test_command_line_refreshes_the_given_lake(spark, odd, tmp_path):
    main(["weekly_postings_refresh", odd, "--lake", str(tmp_path / "lake"), "--week", "2024-01-08", "--output", str(tmp_path / "out")])
    log = spark.read.parquet(str(tmp_path / "lake/log/writes")).collect()
    assert {(r.run, r.layer, r.table_name, r.week_start) for r in log} == {
        (1, "bronze", "postings", SECOND), (1, "silver", "silver_postings", SECOND), (1, "gold", "fact_postings", SECOND)
    }
    with pytest.raises(SystemExit):
        main(["salary_by_skill", odd, "--lake", str(tmp_path)])


def test_scheduled_run_without_weeks_fills_the_calendar(spark, odd):
    assert_same_rows(jobs.lake_scheduled_run(spark, odd).drop("columns"), lake_runs.LAKE_SCHEDULED_RUN_SQL, odd)


@pytest.fixture()
def delivered(spark, odd, tmp_path):
    """A lake with every second posting of three weeks, the other postings, and a lake with all of them."""
    week = week_start_of(F.col("original_listed_time"))
    postings = RawTables(spark, odd)["postings"].where(week.between(FIRST, dt.date(2024, 6, 3)))
    late = (F.col("job_id") % 2 == 0) & (week >= SECOND) & (week != THIRD)
    lake, whole = Lake(spark, str(tmp_path / "lake")), Lake(spark, str(tmp_path / "whole"))
    layers.refresh_weeks({"postings": postings.where(~late)}, lake, "postings", FIRST, dt.date(2024, 5, 6))
    layers.refresh_weeks({"postings": postings}, whole, "postings", FIRST, dt.date(2024, 6, 3))
    rest = postings.where(~late & (week > dt.date(2024, 5, 6)))
    return lake, postings.where(late).unionByName(rest), whole


def test_a_late_delivery_touches_only_its_weeks(delivered):
    lake, late, whole = delivered
    before = {d: _files(lake, d) for d in layers.WEEKLY_DATASETS["postings"]}
    counts = {r.week_start: r["count"] for r in lake.spark.read.parquet(lake.path("weekly", "bronze_postings")).groupBy("week_start").count().collect()}
    report = lake_runs.take_delivery(lake, "postings", late, "late").collect()
    assert _stored(lake) == _stored(whole)
    touched = {f"week_start={r.week_start}" for r in report}
    assert touched and f"week_start={FIRST}" not in touched and f"week_start={THIRD}" not in touched
    for dataset, files in before.items():
        now = _files(lake, dataset)
        assert all(now[week] == names for week, names in files.items() if week not in touched)
    for r in report:
        assert r.bronze_before == counts.get(r.week_start, 0) and r.bronze_added > 0 and r.gold_after >= r.gold_before
    assert sum(r.bronze_added for r in report) == late.count()
    files = _files(lake, "bronze_postings")
    again = lake_runs.take_delivery(lake, "postings", late, "late").collect()
    assert sorted(again) == sorted(report) and _files(lake, "bronze_postings") == files


@pytest.mark.parametrize("writes", range(3))
def test_a_delivery_cut_off_is_taken_in_once(delivered, monkeypatch, writes):
    lake, late, whole = delivered
    write, done = Lake.write_weeks, []

    def cut_off(self, name, df, weeks, **how):
        if len(done) == writes:
            write(self, name, df.where("job_id % 3 = 0"), weeks[:2], **how)
            raise RuntimeError("cut off")
        done.append(name)
        return write(self, name, df, weeks, **how)

    with monkeypatch.context() as patched:
        patched.setattr(Lake, "write_weeks", cut_off)
        with pytest.raises(RuntimeError):
            lake_runs.take_delivery(lake, "postings", late, "late")
    lake_runs.take_delivery(lake, "postings", late, "late")
    assert _stored(lake) == _stored(whole)


def test_an_empty_delivery_changes_nothing(delivered):
    lake, late, _ = delivered
    stored = _stored(lake)
    assert lake_runs.take_delivery(lake, "postings", late.limit(0), "nothing").collect() == []
    assert _stored(lake) == stored


@pytest.mark.parametrize("stopped_after", [None, 0, 1, 2])
def test_a_changed_source_is_followed_week_by_week(spark, delivered, monkeypatch, stopped_after):
    lake, late, _ = delivered
    stored = lake.read_weeks("bronze_postings", layers.RAW_TABLES["postings"].schema).drop("week_start")
    week = week_start_of(F.col("original_listed_time"))
    source = stored.where(week != SECOND).withColumn("skills_desc", F.when(week == THIRD, "").otherwise(F.col("skills_desc")))
    source.write.parquet(f"{lake.root}/source")
    source, before = spark.read.parquet(f"{lake.root}/source"), _files(lake, "bronze_postings")
    if stopped_after is not None:
        write, done = Lake.write_weeks, []

        def cut_off(self, name, df, weeks, **how):
            if len(done) == stopped_after:
                raise RuntimeError("cut off")
            done.append(name)
            return write(self, name, df, weeks, **how)

        with monkeypatch.context() as patched:
            patched.setattr(Lake, "write_weeks", cut_off)
            with pytest.raises(RuntimeError):
                lake_runs.follow_source(lake, "postings", source)
    report = {r.week_start: r for r in lake_runs.follow_source(lake, "postings", source).collect()}
    assert set(report) == {SECOND, THIRD}
    assert (report[SECOND].bronze_after, report[SECOND].gold_after) == (0, 0) and report[SECOND].changed_jobs > 0
    whole = Lake(spark, f"{lake.root}/anew")
    layers.refresh_weeks({"postings": source}, whole, "postings", FIRST, dt.date(2024, 5, 6))
    assert _stored(lake) == _stored(whole)
    assert {w: f for w, f in _files(lake, "bronze_postings").items() if str(SECOND) not in w and str(THIRD) not in w} == {
        w: f for w, f in before.items() if str(SECOND) not in w and str(THIRD) not in w
    }
    assert lake_runs.follow_source(lake, "postings", source).collect() == []


def test_new_columns_are_kept_and_lost_ones_stop_the_copy(spark, odd, tmp_path):
    lake, postings = Lake(spark, str(tmp_path)), RawTables(spark, odd)["postings"]
    narrow = postings.select("original_listed_time", "job_id")
    lake_runs.copy_weeks(lake, "postings", narrow, FIRST, FIRST)
    wide = postings.select("job_id", F.lit(1.5).alias("Bonus"), "original_listed_time")
    lake_runs.copy_weeks(lake, "postings", wide, SECOND, SECOND)
    got = lake_runs.read_copied_weeks(lake, "postings")
    assert got.columns == ["original_listed_time", "job_id", "Bonus", "week_start"]
    assert {tuple(r) for r in got.select("week_start", "Bonus").distinct().collect()} == {(FIRST, None), (SECOND, 1.5)}
    files = _files(lake, "bronze_postings")
    for source, column in ((narrow, "Bonus"), (wide.withColumn("job_id", F.col("job_id").cast("string")), "job_id")):
        with pytest.raises(ValueError, match=column):
            lake_runs.copy_weeks(lake, "postings", source, FIRST, THIRD)
    assert _files(lake, "bronze_postings") == files
