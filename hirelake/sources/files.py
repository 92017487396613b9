"""Delimited-text sources: header-first CSV files with quoted multi-line fields.

The schema is declared up front: every field is read as text and bound to
the declared columns by position (the header names are ignored), then
converted with the lenient load rules.  Multi-line records are read whole,
so a file is one split; parallelism comes from having many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.coerce import lenient_select
from hirelake.schemas import POSTINGS, TableSpec, all_string_schema

CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "enforceSchema": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}


def read_csv_text(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """The files' fields as text, bound by position to the spec's column names."""
    return spark.read.schema(all_string_schema(spec)).options(**CSV_READ_OPTIONS).csv(path)


def read_csv_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """CSV files converted to the spec's declared types with the lenient load rules.

    Line breaks inside quoted fields are stored as LF: a CRLF pair becomes one LF.
    """
    text = read_csv_text(spark, path, spec)
    unix = text.select([F.regexp_replace(F.col(c), "\r\n", "\n").alias(c) for c in text.columns])
    return lenient_select(unix, spec)


def read_postings_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_table(spark, path, POSTINGS)
