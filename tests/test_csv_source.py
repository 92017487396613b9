"""Header-first CSV files with quoted multi-line fields, read by position with lenient rules.

The file below is made up for the test: two postings with commas, doubled
quotes, a line starting with '#', CRLF inside a field, non-ASCII punctuation,
blank and '\\N' numbers, a number in scientific notation and '0' in text.
"""

from __future__ import annotations

from decimal import Decimal

from hirelake.schemas import POSTINGS
from hirelake.sources.files import read_postings_csv


def _record(values: dict) -> str:
    fields = []
    for name in POSTINGS.names:
        v = values.get(name)
        fields.append("" if v is None else '"' + str(v).replace('"', '""') + '"')
    return ",".join(fields)


def test_multiline_csv_by_position(spark, tmp_path):
    header = ",".join(f"header_{i}" for i in range(len(POSTINGS.names)))
    first = _record(
        {
            "job_id": "12.0",
            "company_name": "Acme, Inc.",
            "title": 'Senior "Data" Engineer',
            "description": "Line one\r\n# not a comment\r\nLast line – with a dash",
            "max_salary": "120000.555",
            "original_listed_time": "1.71349E+12",
            "views": "\\N",
            "zip_code": "0",
        }
    )
    second = _record({"job_id": "13", "company_name": "", "applies": "n/a"})
    (tmp_path / "part-0.csv").write_bytes(("\n".join([header, first, second]) + "\n").encode("utf-8"))
    rows = {r["job_id"]: r for r in read_postings_csv(spark, str(tmp_path)).collect()}
    assert set(rows) == {12, 13}
    a, b = rows[12], rows[13]
    assert a["company_name"] == "Acme, Inc." and a["title"] == 'Senior "Data" Engineer'
    assert a["description"] == "Line one\n# not a comment\nLast line – with a dash"
    assert a["max_salary"] == Decimal("120000.56") and a["original_listed_time"] == 1713490000000
    assert a["views"] == 0 and a["zip_code"] == "0" and a["fips"] == ""
    assert b["company_name"] == "" and b["applies"] == 0 and b["max_salary"] == Decimal("0.00")
