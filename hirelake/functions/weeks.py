"""The Monday-start weekly calendar, in UTC, computed with integer arithmetic.

Arithmetic on epoch values keeps the expressions independent of the session
time zone and lets range filters on the bare time column reach the Parquet
scan as pushed predicates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_WEEK = 7 * MS_PER_DAY
# The calendar's first week starts on Monday 2023-01-02 00:00 UTC.
CALENDAR_START = dt.date(2023, 1, 2)
CALENDAR_START_MS = 1_672_617_600_000
_EPOCH = dt.date(1970, 1, 1)


def parse_monday(value: str | dt.date) -> dt.date:
    """Parse a week start; anything but a Monday is an error, never a full load."""
    if isinstance(value, dt.datetime):
        raise ValueError(f"week start must be a date, got {value!r}")
    if isinstance(value, dt.date):
        day = value
    else:
        try:
            day = dt.date.fromisoformat(str(value))
        except ValueError as err:
            raise ValueError(f"malformed week start {value!r}") from err
    if day.weekday() != 0:
        raise ValueError(f"week start {day} is not a Monday")
    return day


def _day_ms(day: dt.date) -> int:
    return (day - _EPOCH).days * MS_PER_DAY


def week_bounds_ms(week_start: dt.date, unit_ms: int = 1) -> tuple[int, int]:
    """Inclusive [low, high] epoch bounds of a week, in units of unit_ms."""
    low = _day_ms(week_start) // unit_ms
    return low, low + MS_PER_WEEK // unit_ms - 1


def day_bounds_ms(day: dt.date, unit_ms: int = 1) -> tuple[int, int]:
    low = _day_ms(day) // unit_ms
    return low, low + MS_PER_DAY // unit_ms - 1


def week_number(ms: Column) -> Column:
    """The number of the Monday-start week of an epoch time in milliseconds; week 0 has 1970-01-01.

    1970-01-01 was a Thursday, so shifting the day number by 3 aligns weeks on Mondays.
    """
    return F.floor((F.floor(ms / F.lit(MS_PER_DAY)) + F.lit(3)) / F.lit(7))


def monday_of(number: Column) -> Column:
    """The Monday of a week number; NULL if it cannot be represented as a date."""
    return F.date_from_unix_date((number * F.lit(7) - F.lit(3)).try_cast("int"))


def week_start_of(t: Column, unit_ms: int = 1) -> Column:
    """The Monday on or before the UTC date of epoch value t.

    NULL when t is NULL or before the calendar start, and also when t is so
    large that its date cannot be represented, rather than failing the job.
    """
    ms = t if unit_ms == 1 else F.try_multiply(t, F.lit(unit_ms))
    return F.when(ms >= F.lit(CALENDAR_START_MS), monday_of(week_number(ms)))


def week_end(week_start: Column) -> Column:
    return F.date_add(week_start, 7)


def partition_label(week_start: Column) -> Column:
    """'<start>_to_<start + 7 days>', both as YYYY-MM-DD; NULL when there is no week."""
    label = F.concat_ws(
        "_to_",
        F.date_format(week_start, "yyyy-MM-dd"),
        F.date_format(week_end(week_start), "yyyy-MM-dd"),
    )
    return F.when(week_start.isNotNull(), label)


def mondays(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every Monday from first to last inclusive."""
    first, last = parse_monday(first), parse_monday(last)
    if first > last:
        raise ValueError(f"first week {first} is after last week {last}")
    n = (last - first).days // 7
    return [first + dt.timedelta(days=7 * i) for i in range(n + 1)]


def week_start_sql(column: str, unit_ms: int = 1) -> str:
    """DuckDB SQL for week_start_of: the Monday on or before the value's UTC date."""
    ms = f"({column} * {unit_ms})" if unit_ms != 1 else column
    monday = f"(DATE '1970-01-01' + CAST(floor((floor({ms} / {MS_PER_DAY}) + 3) / 7) * 7 - 3 AS INTEGER))"
    return f"(CASE WHEN {ms} >= {CALENDAR_START_MS} THEN {monday} END)"
