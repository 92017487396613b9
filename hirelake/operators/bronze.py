"""Bronze extraction: unmodified copies, whole or one week (or day) at a time.

Week slices filter the bare time column with constant bounds, so the
predicate reaches the Parquet scan and skips row groups outside the week.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.weeks import (
    day_bounds_ms,
    parse_monday,
    partition_label,
    week_bounds_ms,
    week_end,
    week_start_of,
    week_start_sql,
)
from hirelake.schemas import RAW_TABLES, TableSpec

WEEK = "week_start"


def _spec(name: str) -> TableSpec:
    spec = RAW_TABLES[name]
    if spec.time_column is None:
        raise ValueError(f"{name} has no time column")
    return spec


def extract_week(df: DataFrame, table: str, week_start: str | dt.date | None) -> DataFrame:
    """Rows whose time falls in the given Monday-start UTC week, plus week_start.

    With week_start None the whole table is returned unchanged (no week column).
    A malformed week is an error, never a silent full load.
    """
    if week_start is None:
        return df
    monday = parse_monday(week_start)
    spec = _spec(table)
    low, high = week_bounds_ms(monday, spec.time_unit_ms)
    t = F.col(spec.time_column)
    return df.where((t >= F.lit(low)) & (t <= F.lit(high))).withColumn(WEEK, F.lit(monday))


def extract_weeks(df: DataFrame, table: str, first: dt.date, last: dt.date) -> DataFrame:
    """Rows of every week from first to last, each labelled with its week_start."""
    spec = _spec(table)
    low, _ = week_bounds_ms(parse_monday(first), spec.time_unit_ms)
    _, high = week_bounds_ms(parse_monday(last), spec.time_unit_ms)
    t = F.col(spec.time_column)
    return df.where((t >= F.lit(low)) & (t <= F.lit(high))).withColumn(
        WEEK, week_start_of(t, spec.time_unit_ms)
    )


def extract_day(df: DataFrame, table: str, day: str | dt.date) -> DataFrame:
    """Rows whose time falls on one UTC day, plus the day."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    spec = _spec(table)
    low, high = day_bounds_ms(day, spec.time_unit_ms)
    t = F.col(spec.time_column)
    return df.where((t >= F.lit(low)) & (t <= F.lit(high))).withColumn("day", F.lit(day))


def assign_weeks(postings: DataFrame) -> DataFrame:
    """Every posting labelled with its week and the week's partition name."""
    week = week_start_of(F.col("original_listed_time"))
    return postings.select(
        "job_id",
        "original_listed_time",
        week.alias("week_start"),
        week_end(week).alias("week_end"),
        partition_label(week).alias("partition"),
    )


# DuckDB reference SQL over the raw tables, for the default week (2024-01-01).
_WEEK = dt.date(2024, 1, 1)
_P_LOW, _P_HIGH = week_bounds_ms(_WEEK)
_E_LOW, _E_HIGH = week_bounds_ms(_WEEK, 1000)
_D_LOW, _D_HIGH = day_bounds_ms(_WEEK)
_FIRST_LOW, _ = week_bounds_ms(dt.date(2023, 1, 2))
_, _LAST_HIGH = week_bounds_ms(dt.date(2024, 12, 23))
_POSTINGS_WEEK = week_start_sql("original_listed_time")

WEEK_ASSIGN_SQL = f"""
SELECT job_id, original_listed_time, {_POSTINGS_WEEK} AS week_start,
  {_POSTINGS_WEEK} + 7 AS week_end,
  strftime({_POSTINGS_WEEK}, '%Y-%m-%d') || '_to_' || strftime({_POSTINGS_WEEK} + 7, '%Y-%m-%d') AS partition
FROM postings
"""

BRONZE_POSTINGS_WEEK_SQL = f"""
SELECT *, DATE '{_WEEK}' AS week_start FROM postings
WHERE original_listed_time BETWEEN {_P_LOW} AND {_P_HIGH}
"""

BRONZE_EMPLOYEE_COUNTS_WEEK_SQL = f"""
SELECT *, DATE '{_WEEK}' AS week_start FROM employee_counts
WHERE time_recorded BETWEEN {_E_LOW} AND {_E_HIGH}
"""

BRONZE_POSTINGS_FULL_SQL = "SELECT * FROM postings"

BRONZE_POSTINGS_DAY_SQL = f"""
SELECT *, DATE '{_WEEK}' AS day FROM postings WHERE original_listed_time BETWEEN {_D_LOW} AND {_D_HIGH}
"""

# Every calendar week from 2023-01-02 to 2024-12-23, read back whole.
LAKE_READ_WEEK_SQL = f"""
SELECT *, {_POSTINGS_WEEK} AS week_start FROM postings
WHERE original_listed_time BETWEEN {_FIRST_LOW} AND {_LAST_HIGH}
"""
