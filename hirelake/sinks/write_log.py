"""The write log of a lake: what each run stored, with row counts and columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.sinks.files import path_exists
from hirelake.sources.lake import Lake

LOG_SCHEMA = "run int, layer string, table_name string, week_start date, rows bigint, columns string"


@dataclass(frozen=True)
class Written:
    """One dataset written as a whole."""

    layer: str
    table_name: str
    rows: int
    columns: tuple[str, ...] = ()


class WriteLog:
    """The log kept in a lake.  One run at a time may write to a lake."""

    def __init__(self, lake: Lake):
        self.spark = lake.spark
        self.path = lake.path("log", "writes")
        self.run = 1 + (self.read().agg(F.max("run")).first()[0] or 0)

    def read(self) -> DataFrame:
        """Every write so far; no rows for a lake without a log."""
        if path_exists(self.spark, self.path):
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.path)
        return self.spark.createDataFrame([], LOG_SCHEMA)

    def add(self, rows: DataFrame) -> None:
        """Log rows of the columns layer, table_name, week_start, rows and columns under this run."""
        names = ["layer", "table_name", "week_start", "rows", "columns"]
        rows.select(F.lit(self.run).alias("run"), *names).coalesce(1).write.mode("append").parquet(self.path)

    def add_whole(self, written: list[Written]) -> None:
        """Log datasets written as a whole."""
        rows = [(self.run, w.layer, w.table_name, None, w.rows, ",".join(w.columns)) for w in written]
        self.add(self.spark.createDataFrame(rows, LOG_SCHEMA))
