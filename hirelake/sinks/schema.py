"""Schema mapping for analytic-store tables, and conforming frames to a schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

_INTEGERS = (ByteType, ShortType, IntegerType, LongType)
_FLOATS = (FloatType, DoubleType, DecimalType)


def wide_type_name(dtype: DataType) -> str:
    """Integers -> Int64, floats and decimals -> Float64, booleans -> UInt8, else String."""
    if isinstance(dtype, _INTEGERS):
        return "Int64"
    if isinstance(dtype, _FLOATS):
        return "Float64"
    if isinstance(dtype, BooleanType):
        return "UInt8"
    return "String"


# The Spark type that stores each wide type.
WIDE_SPARK_TYPES: dict[str, DataType] = {
    "Int64": LongType(),
    "Float64": DoubleType(),
    "UInt8": ByteType(),
    "String": StringType(),
}


def widen_schema(schema: StructType) -> StructType:
    return StructType(
        [StructField(f.name, WIDE_SPARK_TYPES[wide_type_name(f.dataType)], True) for f in schema.fields]
    )


def schema_mapping(spark: SparkSession, schema: StructType) -> DataFrame:
    """One row per column: name, Spark type, wide type and 1-based position."""
    rows = [
        (f.name, f.dataType.simpleString(), wide_type_name(f.dataType), i)
        for i, f in enumerate(schema.fields, start=1)
    ]
    return spark.createDataFrame(
        rows, "column_name string, source_type string, target_type string, position int"
    )


def conform(df: DataFrame, target: StructType) -> DataFrame:
    """df shaped to target: missing columns NULL, extras dropped, columns cast and ordered.

    Only non-nullable integer columns have NULL replaced by 0.
    """
    present = set(df.columns)
    cols = []
    for f in target.fields:
        value = F.col(f.name) if f.name in present else F.lit(None)
        value = value.cast(f.dataType)
        if not f.nullable and isinstance(f.dataType, _INTEGERS):
            value = F.coalesce(value, F.lit(0).cast(f.dataType))
        cols.append(value.alias(f.name))
    return df.select(cols)
