"""The JDBC slice reader's arguments, checked against a stand-in reader.

No database runs here: the stand-in records the calls Spark's reader would get.
"""

from __future__ import annotations

from hirelake.sources.jdbc import key_bounds, read_table_slices


class _Row:
    def __init__(self, values):
        self.values = values

    def asDict(self):
        return dict(self.values)


class _Frame:
    def __init__(self, row):
        self.row = row

    def first(self):
        return self.row


class _Reader:
    def __init__(self, bounds_row):
        self.calls = []
        self.bounds_row = bounds_row

    def jdbc(self, url, table, **kwargs):
        self.calls.append((url, table, kwargs))
        return _Frame(self.bounds_row)


class _Session:
    """A stand-in session whose reader records JDBC calls."""

    def __init__(self, bounds_row):
        self.read = _Reader(bounds_row)


def test_bounds_come_from_one_aggregate_query():
    s = _Session(_Row({"LO": 5, "HI": 90}))
    assert key_bounds(s, "jdbc:x", "postings", "job_id", {}) == (5, 90)
    url, query, _ = s.read.calls[0]
    assert "MIN(job_id)" in query and "MAX(job_id)" in query


def test_empty_table_has_zero_bounds():
    s = _Session(_Row({"lo": None, "hi": None}))
    assert key_bounds(s, "jdbc:x", "postings", "job_id", {}) == (0, 0)


def test_slices_cover_the_whole_key_range():
    s = _Session(_Row({"lo": 5, "hi": 90}))
    read_table_slices(s, "jdbc:x", "postings", "job_id", 4, {"user": "u"})
    _, table, kwargs = s.read.calls[-1]
    assert table == "postings"
    assert (kwargs["column"], kwargs["lowerBound"], kwargs["upperBound"], kwargs["numPartitions"]) == ("job_id", 5, 91, 4)
    assert kwargs["properties"]["user"] == "u" and kwargs["properties"]["fetchsize"] == "10000"
