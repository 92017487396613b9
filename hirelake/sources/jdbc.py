"""Parallel reads of a table from a relational database over JDBC.

The table is read in slices split on ranges of an integer key.  Spark puts
rows below the lower bound and rows with a NULL key into the first slice and
rows above the upper bound into the last, so no row is lost or doubled at a
slice border.  Bounds default to the key's minimum and maximum, fetched with
one aggregate query that the database answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict[str, str]) -> tuple[int, int]:
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = {k.lower(): v for k, v in spark.read.jdbc(url, query, properties=properties).first().asDict().items()}
    lo, hi = row["lo"], row["hi"]
    if lo is None:
        return 0, 0
    return int(lo), int(hi)


def read_table_slices(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    slices: int,
    properties: dict[str, str] | None = None,
    bounds: tuple[int, int] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """The whole table, read as `slices` parallel range queries on `key`."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    lo, hi = bounds or key_bounds(spark, url, table, key, props)
    return spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=max(1, slices),
        properties=props,
    )
