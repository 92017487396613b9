"""Table maintenance: replace, upsert, append, column-subset writes, schema mapping."""

from __future__ import annotations

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from hirelake.sinks.files import write_dataset
from hirelake.sinks.schema import conform, schema_mapping, widen_schema
from hirelake.sinks.tables import append_batch, replace_table, upsert_rows, upsert_table, write_columns


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_example(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k bigint, v string")
    batch = spark.createDataFrame([(2, "x"), (2, "y"), (None, "z")], "k bigint, v string")
    got = upsert_rows(target, batch, ["k"])
    assert _rows(got) == _rows(spark.createDataFrame([(1, "a"), (None, "c"), (2, "x"), (2, "y"), (None, "z")], "k bigint, v string"))


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 5), st.text(max_size=3)), max_size=8),
    st.dictionaries(st.integers(0, 8), st.text(max_size=3), max_size=5),
)
def test_upsert_twice_equals_once(spark, target_rows, batch_map):
    target = spark.createDataFrame(target_rows, "k bigint, v string")
    batch = spark.createDataFrame(list(batch_map.items()), "k bigint, v string")
    once = upsert_rows(target, batch, ["k"])
    twice = upsert_rows(once, batch, ["k"])
    assert _rows(once) == _rows(twice)


def test_upsert_binds_by_name_and_keeps_target_on_failure(spark, scratch):
    path = f"{scratch}/t"
    write_dataset(spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string"), path)
    upsert_table(spark.createDataFrame([("x", 2), ("n", 3)], "v string, k bigint"), path, ["k"])
    assert _rows(spark.read.parquet(path)) == [(1, "a"), (2, "x"), (3, "n")]
    failing = spark.createDataFrame([("boom", 4)], "v string, k bigint").withColumn(
        "k", F.col("v").cast("bigint")
    )
    with pytest.raises(Exception):
        upsert_table(failing, path, ["k"])
    assert _rows(spark.read.parquet(path)) == [(1, "a"), (2, "x"), (3, "n")]


def test_replace_keeps_schema_order_and_earlier_content_on_failure(spark, scratch):
    path = f"{scratch}/t"
    write_dataset(spark.createDataFrame([(1, "old")], "id bigint, name string"), path)
    replace_table(spark.createDataFrame([("new", 5)], "name string, id int"), path)
    stored = spark.read.parquet(path)
    assert stored.dtypes == [("id", "bigint"), ("name", "string")]
    assert _rows(stored) == [(5, "new")]
    bad = spark.createDataFrame([("x", "not a number")], "name string, id string").withColumn(
        "id", F.col("id").cast("int")
    )
    with pytest.raises(Exception):
        replace_table(bad, path)
    assert _rows(spark.read.parquet(path)) == [(5, "new")]


@pytest.mark.parametrize("failing_move", [1, 2])
def test_replace_keeps_earlier_content_when_a_move_fails(spark, scratch, monkeypatch, failing_move):
    from hirelake.sinks import files

    path, move, moves = f"{scratch}/t", files._move, []
    write_dataset(spark.createDataFrame([(1, "old")], "id bigint, name string"), path)

    def failing(session, source, target):
        moves.append(target)
        if len(moves) == failing_move:
            raise OSError("storage is away")
        move(session, source, target)

    monkeypatch.setattr(files, "_move", failing)
    with pytest.raises(OSError):
        replace_table(spark.createDataFrame([(5, "new")], "id bigint, name string"), path)
    assert _rows(spark.read.parquet(path)) == [(1, "old")]


def test_append_skips_empty_batches_and_keeps_repeats(spark, scratch):
    path = f"{scratch}/t"
    df = spark.createDataFrame([(1, Decimal("2.50"))], "a int, b decimal(15,2)")
    assert append_batch(df.limit(0), path) is None
    with pytest.raises(Exception):
        spark.read.parquet(path).collect()
    append_batch(df, path)
    append_batch(df, path)
    stored = spark.read.parquet(path)
    assert stored.dtypes == [("a", "bigint"), ("b", "double")]
    assert stored.count() == 2


def test_write_columns_leaves_others_null(spark, scratch):
    path = f"{scratch}/t"
    write_dataset(spark.createDataFrame([], "a bigint, b string, c string"), path)
    write_columns(spark.createDataFrame([(1, "x", "y")], "a bigint, b string, c string"), path, ["a", "c"])
    assert _rows(spark.read.parquet(path)) == [(1, None, "y")]


def test_conform_example(spark):
    target = StructType(
        [StructField("a", LongType(), False), StructField("b", LongType(), True), StructField("c", StringType(), True)]
    )
    got = conform(spark.createDataFrame([(5, 1)], "c int, extra int"), target)
    assert got.columns == ["a", "b", "c"] and [tuple(r) for r in got.collect()] == [(0, None, "5")]


def test_schema_mapping(spark):
    schema = spark.createDataFrame([], "a tinyint, b decimal(15,2), c boolean, d date, e double").schema
    got = [tuple(r) for r in schema_mapping(spark, schema).collect()]
    assert got == [
        ("a", "tinyint", "Int64", 1),
        ("b", "decimal(15,2)", "Float64", 2),
        ("c", "boolean", "UInt8", 3),
        ("d", "date", "String", 4),
        ("e", "double", "Float64", 5),
    ]
    assert [f.dataType.simpleString() for f in widen_schema(schema).fields] == [
        "bigint",
        "double",
        "tinyint",
        "string",
        "double",
    ]


def test_marts_registered_as_catalog_tables(spark, sf001, scratch):
    from hirelake.plans import layers
    from hirelake.sources.lake import Lake
    from hirelake.sources.tables import RawTables

    raw, lake = RawTables(spark, sf001), Lake(spark, scratch)
    report = {r["mart"]: r["rows"] for r in layers.build_marts(raw, lake, database="job_marts").collect()}
    for name, rows in report.items():
        assert spark.table(f"job_marts.{name}").count() == rows
    layers.build_marts(raw, lake, database="job_marts")
    assert spark.sql("SELECT COUNT(*) FROM job_marts.skills_demand").first()[0] == report["skills_demand"]
    with pytest.raises(ValueError):
        from hirelake.sinks.catalog import register_table

        register_table(spark, "job_marts", "bad name; drop", scratch)


def test_replace_catalog_table_binds_by_name(spark, scratch):
    from hirelake.sinks.catalog import register_table, replace_table_contents

    path = f"{scratch}/t"
    write_dataset(spark.createDataFrame([(1, "old")], "id bigint, name string"), path)
    name = register_table(spark, "upkeep", "people", path)
    replace_table_contents(spark.createDataFrame([("new", 7)], "name string, id int"), name)
    assert [tuple(r) for r in spark.table(name).collect()] == [(7, "new")]
    with pytest.raises(Exception):
        replace_table_contents(spark.table(name), name)
    assert [tuple(r) for r in spark.table(name).collect()] == [(7, "new")]
