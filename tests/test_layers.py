"""Layer refreshes: reruns give identical stored data, and each layer is built
from the stored layer below it."""

from __future__ import annotations

from pyspark.sql import functions as F

from hirelake.plans import layers
from hirelake.sources.lake import Lake
from hirelake.sources.tables import RawTables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _stored(spark, lake, report):
    return {(r["layer"], r["table_name"]): _rows(spark.read.parquet(lake.path(r["layer"], r["table_name"]))) for r in report}


def test_static_refresh_rerun_is_identical(spark, sf001, scratch):
    raw, lake = RawTables(spark, sf001), Lake(spark, scratch)
    first = layers.refresh_static_layers(raw, lake).collect()
    before = _stored(spark, lake, first)
    second = layers.refresh_static_layers(raw, lake).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    assert _stored(spark, lake, second) == before
    assert len(first) == 25


def test_gold_reads_stored_silver(spark, sf001, scratch):
    raw, lake = RawTables(spark, sf001), Lake(spark, scratch)
    layers.write_bronze(raw, lake, ("skills", "job_skills"))
    layers.write_silver(lake, ("silver_skills", "silver_job_skills"))
    # A made-up change to the stored silver skills: names upper-cased.
    changed = lake.read("silver", "silver_skills").withColumn("skill_name", F.upper("skill_name"))
    lake.replace("silver", "silver_skills", changed)
    layers.write_gold(lake, ("dim_job_skills",))
    names = {r["skill_name"] for r in lake.read("gold", "dim_job_skills").collect() if r["skill_name"]}
    assert names and all(n == n.upper() for n in names)
