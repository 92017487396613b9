"""Text and lenient-number expressions against plain-Python statements of the same rules, on random strings."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hirelake.functions.coerce import lenient_column
from hirelake.functions.text import normalise_name, strip_line_breaks, unquote_first_span
from hirelake.schemas import POSTINGS

TEXT = st.one_of(st.none(), st.text(alphabet='ab" ,\r\n\t É', max_size=10))


def _unquote(v):
    if v is None:
        return None
    m = re.search(r'"([^"]+)"', v)
    return m.group(1) if m else v


def _strip(v):
    return None if v is None else v.replace("\r", "").replace("\n", "")


def _normalise(v):
    if v is None:
        return None
    s = re.sub(r"\s+", " ", v.lower()).strip(" ")
    return s or None


@settings(max_examples=10, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_text_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(
        unquote_first_span(F.col("v")), strip_line_breaks(F.col("v")), normalise_name(F.col("v"))
    ).collect()
    assert [tuple(r) for r in got] == [(_unquote(v), _strip(v), _normalise(v)) for v in values]


def _lenient_number(text, scale, low, high):
    """Plain-Python statement of the lenient rule for numeric fields."""
    if text is None or text in ("", "\\N"):
        return Decimal(0)
    try:
        value = Decimal(text.strip())
    except InvalidOperation:
        return Decimal(0)
    if not value.is_finite():
        return Decimal(0)
    rounded = value.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    return rounded if low <= rounded <= high else Decimal(0)


NUMERIC_TEXT = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.eE+- x", max_size=12),
    st.sampled_from(["\\N", "", "12.0", "1.71349E+12", "2.5", "-2.5", "127.5", "-128.4", "9e18", "NaN"]),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(NUMERIC_TEXT, min_size=1, max_size=40))
def test_lenient_numbers(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    cols = [POSTINGS.column(c) for c in ("job_id", "remote_allowed", "max_salary")]
    got = df.select([lenient_column(F.col("v"), c).alias(c.name) for c in cols]).collect()
    money = Decimal("9999999999999.99")
    for v, row in zip(values, got):
        assert Decimal(row["job_id"]) == _lenient_number(v, 0, -(2**63), 2**63 - 1), v
        assert Decimal(row["remote_allowed"]) == _lenient_number(v, 0, -128, 127), v
        assert row["max_salary"] == _lenient_number(v, 2, -money, money), v
