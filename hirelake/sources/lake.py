"""The layered Parquet lake: `<root>/<layer>/<dataset>`.

Whole datasets live under `bronze/`, `silver/`, `gold/`, `mart/`, `loaded/`
and `serving/`; week-partitioned datasets live under `weekly/` and carry a
`week_start` partition column.  `deliveries/` records what was taken in late
and `log/` every write.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from hirelake.functions.weeks import parse_monday
from hirelake.sinks.files import WEEK_COLUMN, WriteResult, replace_staged, write_dataset, write_weeks

LAYERS = ("loaded", "bronze", "silver", "gold", "mart", "serving", "weekly", "olap", "deliveries", "log")


def with_week_column(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField(WEEK_COLUMN, DateType(), True)])


class Lake:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, name: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.root}/{layer}/{name}"

    # whole datasets
    def write(self, layer: str, name: str, df: DataFrame) -> WriteResult:
        return write_dataset(df, self.path(layer, name))

    def replace(self, layer: str, name: str, df: DataFrame) -> WriteResult:
        """Replace a dataset through a staged copy; safe when df reads that dataset."""
        return replace_staged(df, self.path(layer, name))

    def read(self, layer: str, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a stored dataset; one that does not exist is an error."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(layer, name))

    # week-partitioned datasets
    def write_weeks(
        self, name: str, df: DataFrame, weeks: list[dt.date], whole: bool = False, arranged: bool = False
    ) -> WriteResult:
        return write_weeks(df, self.path("weekly", name), weeks, whole=whole, arranged=arranged)

    def read_weeks(
        self, name: str, schema: StructType, week: str | dt.date | None = None
    ) -> DataFrame:
        """Read one stored week, or every stored week when week is None.

        A week that was never stored, or a dataset that does not exist, is an
        error rather than an empty result.
        """
        full_schema = with_week_column(schema)
        root = self.path("weekly", name)
        if week is None:
            return self.spark.read.schema(full_schema).parquet(root)
        monday = parse_monday(week)
        part = f"{root}/{WEEK_COLUMN}={monday.isoformat()}"
        df = self.spark.read.schema(full_schema).option("basePath", root).parquet(part)
        return df.where(F.col(WEEK_COLUMN) == F.lit(monday))
