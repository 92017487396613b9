"""Column expressions shared by the jobs: built-in Spark functions only, so
every expression stays inside whole-stage code generation."""

from hirelake.functions.weeks import (
    CALENDAR_START,
    CALENDAR_START_MS,
    day_bounds_ms,
    mondays,
    partition_label,
    parse_monday,
    week_bounds_ms,
    week_end,
    week_start_of,
)
from hirelake.functions.coerce import lenient_column, lenient_select
from hirelake.functions.pay import impute_median, mean_as_double
from hirelake.functions.text import normalise_name, strip_line_breaks, unquote_first_span

__all__ = [
    "CALENDAR_START",
    "CALENDAR_START_MS",
    "day_bounds_ms",
    "impute_median",
    "lenient_column",
    "lenient_select",
    "mean_as_double",
    "mondays",
    "normalise_name",
    "parse_monday",
    "partition_label",
    "strip_line_breaks",
    "unquote_first_span",
    "week_bounds_ms",
    "week_end",
    "week_start_of",
]
