"""Catalog tables over lake datasets.

Stored datasets stay in the lake; a database in the session catalog gets one
external Parquet table per dataset, so SQL users and BI tools can query them by
name.  Registering is idempotent and cheap: it points the table at the dataset's
folder and refreshes its file listing, without copying data.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from hirelake.sinks.tables import bind_by_name

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _checked(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table or database name: {name!r}")
    return name


def register_table(spark: SparkSession, database: str, name: str, path: str) -> str:
    """Create the database if needed and (re)point `database.name` at the dataset."""
    db, table = _checked(database), _checked(name)
    qualified = f"`{db}`.`{table}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    location = path.replace("'", "\\'")
    existing = spark.catalog.tableExists(f"{db}.{table}")
    if existing:
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {qualified}")
    else:
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{location}'")
    return f"{db}.{table}"


def register_tables(spark: SparkSession, database: str, paths: dict[str, str]) -> list[str]:
    """Register several datasets as tables of one database; returns their qualified names."""
    return [register_table(spark, database, name, path) for name, path in paths.items()]


def replace_table_contents(df: DataFrame, qualified_name: str) -> None:
    """Replace a catalog table's rows, keeping its schema and column order.

    Columns are bound by name and cast to the table's types before the
    positional insert.  Spark refuses to overwrite a table that the same
    query reads, so such a replacement fails before any row is removed.
    """
    target = df.sparkSession.table(qualified_name).schema
    bind_by_name(df, target).write.insertInto(qualified_name, overwrite=True)
