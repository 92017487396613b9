"""Column expressions on small rows built here, including odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hirelake.functions import (
    impute_median,
    lenient_column,
    normalise_name,
    parse_monday,
    partition_label,
    strip_line_breaks,
    unquote_first_span,
    week_start_of,
)
from hirelake.functions.weeks import mondays, week_bounds_ms
from hirelake.schemas import POSTINGS


def _one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_unquote_first_span(spark):
    values = ['"A, B"', 'x "y" "z"', '""a""', '""', '"open', None, "", "plain", '" "']
    got = [r[0] for r in _one_column(spark, values).select(unquote_first_span(F.col("v"))).collect()]
    assert got == ["A, B", "y", "a", '""', '"open', None, "", "plain", " "]


def test_strip_line_breaks_keeps_spaces_and_case(spark):
    values = ["SWE\r", "SWE\r\n", "a\nb", " Sp ace\t", None]
    got = [r[0] for r in _one_column(spark, values).select(strip_line_breaks(F.col("v"))).collect()]
    assert got == ["SWE", "SWE", "ab", " Sp ace\t", None]


def test_normalise_name(spark):
    values = ["  Acme   Corp ", "ACME corp", "", "   ", None, "Café\tX", "\u00a0Acme\u2003Corp\u00a0"]
    got = [r[0] for r in _one_column(spark, values).select(normalise_name(F.col("v"))).collect()]
    assert got == ["acme corp", "acme corp", None, None, None, "café x", "acme corp"]


@pytest.mark.parametrize(
    "low, med, high, expected",
    [
        ("1.01", "0", "1.02", Decimal("1.015")),
        ("1", "7", "3", Decimal("7.000")),
        ("1", None, "3", None),
        (None, "0", "3", None),
        ("0", "0", "3", Decimal("1.500")),
    ],
)
def test_impute_median(spark, low, med, high, expected):
    df = spark.createDataFrame([(low, med, high)], "lo string, med string, hi string").select(
        *[F.col(c).cast("decimal(15,2)").alias(c) for c in ("lo", "med", "hi")]
    )
    out = df.select(impute_median(F.col("med"), F.col("lo"), F.col("hi")).alias("m"))
    assert out.schema["m"].dataType.simpleString() == "decimal(16,3)"
    assert out.first()["m"] == expected


def test_week_start_boundaries(spark):
    values = [1704067200000, 1704671999999, 1704672000000, 1672617600000, 1672617599999, 0, None, 1704067200]
    got = [r[0] for r in _one_column(spark, values, "bigint").select(week_start_of(F.col("v"))).collect()]
    assert got == [
        dt.date(2024, 1, 1),
        dt.date(2024, 1, 1),
        dt.date(2024, 1, 8),
        dt.date(2023, 1, 2),
        None,
        None,
        None,
        None,
    ]


def test_absurd_times_fall_in_no_week(spark):
    values = [9_000_000_000_000_000_000, 9_200_000_000_000_000]
    df = _one_column(spark, values, "bigint")
    got = df.select(week_start_of(F.col("v")).isNull(), week_start_of(F.col("v"), 1000).isNull()).collect()
    assert [tuple(r) for r in got] == [(True, True), (False, True)]


def test_week_start_in_seconds(spark):
    got = _one_column(spark, [1704067200, 1704671999], "bigint").select(week_start_of(F.col("v"), 1000)).collect()
    assert [r[0] for r in got] == [dt.date(2024, 1, 1)] * 2


def test_partition_label(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (None,)], "w date")
    assert [r[0] for r in df.select(partition_label(F.col("w"))).collect()] == ["2024-01-01_to_2024-01-08", None]


def test_week_bounds_and_mondays():
    assert week_bounds_ms(dt.date(2024, 1, 1)) == (1704067200000, 1704671999999)
    assert week_bounds_ms(dt.date(2024, 1, 1), 1000) == (1704067200, 1704671999)
    weeks = mondays(dt.date(2023, 1, 2), dt.date(2024, 12, 23))
    assert len(weeks) == 104 and all(w.weekday() == 0 for w in weeks)


@pytest.mark.parametrize("bad", ["2024-01-02", "2024-13-01", "next week", dt.datetime(2024, 1, 1)])
def test_malformed_week_is_an_error(bad):
    with pytest.raises(ValueError):
        parse_monday(bad)


@pytest.mark.parametrize(
    "text, column, expected",
    [
        (None, "job_id", 0),
        ("", "job_id", 0),
        ("\\N", "job_id", 0),
        ("12.0", "job_id", 12),
        ("1.5E+12", "listed_time", 1500000000000),
        ("1.71349E+12", "expiry", 1713490000000),
        ("2.5", "views", 3),
        ("-2.5", "views", -3),
        ("2.49999999995", "views", 2),
        ("12.344999999", "max_salary", Decimal("12.34")),
        ("n/a", "views", 0),
        ("300", "remote_allowed", 0),
        ("1e40", "job_id", 0),
        ("12.345", "max_salary", Decimal("12.35")),
        ("", "title", ""),
        ("\\N", "title", ""),
        ("NULL", "title", "NULL"),
        ("0", "title", "0"),
        ("x" * 20, "currency", "x" * 10),
    ],
)
def test_lenient_load_rules(spark, text, column, expected):
    spec = POSTINGS.column(column)
    out = _one_column(spark, [text]).select(lenient_column(F.col("v"), spec).alias("o"))
    assert out.schema["o"].dataType == spec.dtype
    assert out.first()["o"] == expected
