"""Table maintenance on Parquet datasets: replace, upsert, append and column-subset writes.

Columns are always bound by name and cast to the stored table's types, so a
frame whose columns arrive in another order lands in the right columns.
Operations that read the table they replace go through a staged copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirelake.sinks.files import WriteResult, path_exists, replace_staged, write_dataset
from hirelake.sinks.schema import conform, widen_schema


def stored_schema(spark: SparkSession, path: str) -> StructType | None:
    """The schema of a stored table, or None when there is no table at path."""
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).schema


def bind_by_name(df: DataFrame, target: StructType) -> DataFrame:
    """df's columns selected by name in the target's order and cast to its types."""
    missing = [f.name for f in target.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"frame lacks table columns {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])


def replace_table(df: DataFrame, path: str) -> WriteResult:
    """Replace a table's whole content, keeping its schema and column order.

    The new rows are staged first; if computing them fails, the earlier content stays.
    """
    target = stored_schema(df.sparkSession, path)
    if target is None:
        raise FileNotFoundError(f"no table at {path}")
    return replace_staged(bind_by_name(df, target), path)


def upsert_rows(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows matching no batch row on every key, plus the whole batch.

    NULL keys never match, so target rows with a NULL key always stay; repeats
    inside the batch are all inserted.  Columns follow the target by name.
    """
    batch = bind_by_name(batch, target.schema)
    keep = target.join(batch.select(keys).distinct(), keys, "left_anti")
    return keep.select(target.columns).unionByName(batch)


def upsert_table(batch: DataFrame, path: str, keys: list[str]) -> WriteResult:
    """Upsert a batch into the table at path; it is replaced only once complete."""
    spark = batch.sparkSession
    schema = stored_schema(spark, path)
    if schema is None:
        raise FileNotFoundError(f"no table at {path}")
    target = spark.read.schema(schema).parquet(path)
    return replace_staged(upsert_rows(target, batch, keys), path)


def append_batch(batch: DataFrame, path: str) -> WriteResult | None:
    """Append a batch to an analytic-store table, keeping repeats.

    An empty batch is skipped and creates nothing.  The first non-empty batch
    creates the table with widened types; later ones are conformed to it.
    """
    if batch.isEmpty():
        return None
    schema = stored_schema(batch.sparkSession, path)
    if schema is None:
        return write_dataset(conform(batch, widen_schema(batch.schema)), path, mode="errorifexists")
    return write_dataset(conform(batch, schema), path, mode="append")


def write_columns(df: DataFrame, path: str, columns: list[str]) -> WriteResult:
    """Append only the chosen columns of df to an existing table; the others stay NULL."""
    target = stored_schema(df.sparkSession, path)
    if target is None:
        raise FileNotFoundError(f"no table at {path}")
    unknown = [c for c in columns if c not in target.names]
    if unknown:
        raise ValueError(f"table has no columns {unknown}")
    chosen = set(columns)
    rows = df.select(
        [
            (F.col(f.name) if f.name in chosen else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.fields
        ]
    )
    return write_dataset(rows, path, mode="append")
