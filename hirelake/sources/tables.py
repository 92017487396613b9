"""Readers for the raw job-market tables stored as Parquet.

Tables are read with their declared schema, never an inferred one.  Jobs that
depend on a table's row order (first row per key) read two hidden columns,
the file path and the row index within the file, which together give the
order in which rows were written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.schemas import RAW_TABLES, TableSpec

ROW_FILE = "_row_file"
ROW_INDEX = "_row_index"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, spec: TableSpec | None = None) -> DataFrame:
    """One raw table from `<folder>/<name>.parquet` with its declared schema."""
    spec = spec or RAW_TABLES[name]
    return spark.read.schema(spec.schema).parquet(table_path(folder, name))


def read_table_in_order(spark: SparkSession, folder: str, name: str, spec: TableSpec | None = None) -> DataFrame:
    """As read_table, plus the columns that give each row's position in the table."""
    df = read_table(spark, folder, name, spec)
    return df.select(
        "*",
        F.col("_metadata.file_path").alias(ROW_FILE),
        F.col("_metadata.row_index").alias(ROW_INDEX),
    )


class RawTables:
    """The raw tables of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def ordered(self, name: str) -> DataFrame:
        return read_table_in_order(self.spark, self.folder, name)

    def raw(self, name: str) -> DataFrame:
        """A file as stored, for tables outside the declared eleven (the repair file)."""
        return self.spark.read.parquet(table_path(self.folder, name))
