"""Lenient conversion of text fields to declared types, as a keyed SQL load does.

A field is blank when it is NULL, '' or exactly '\\N'.  Numbers: blank gives
0; otherwise the text is read as a plain or scientific decimal, rounded half
away from zero to the column's scale; text that is not a number, or is out
of the type's range, gives 0.  Text: blank gives ''; otherwise the value is
cut to its declared width in characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, DecimalType, IntegerType, LongType, StringType

from hirelake.schemas import Column as SpecColumn
from hirelake.schemas import TableSpec

_BLANK_MARKER = "\\N"


def _is_blank(c: Column) -> Column:
    return c.isNull() | (c == F.lit("")) | (c == F.lit(_BLANK_MARKER))


def lenient_column(c: Column, spec: SpecColumn) -> Column:
    dtype = spec.dtype
    if isinstance(dtype, StringType):
        value = c if spec.length is None else F.substring(c, 1, spec.length)
        return F.when(_is_blank(c), F.lit("")).otherwise(value)
    if isinstance(dtype, (LongType, IntegerType, ByteType, DecimalType)):
        scale = dtype.scale if isinstance(dtype, DecimalType) else 0
        # Reading the text straight at the column's scale rounds once, half away
        # from zero; the second cast only checks the type's range.
        rounded = c.try_cast(DecimalType(38, scale))
        converted = rounded.try_cast(dtype)
        return F.when(_is_blank(c), F.lit(0).cast(dtype)).otherwise(
            F.coalesce(converted, F.lit(0).cast(dtype))
        )
    raise TypeError(f"no lenient rule for {dtype}")


def lenient_select(df: DataFrame, spec: TableSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bind df's leading columns by position to spec and convert each leniently.

    Columns named in keep (such as row-order columns) pass through unchanged.
    """
    fields = [c for c in df.columns if c not in keep]
    if len(fields) < len(spec.columns):
        raise ValueError(f"{spec.name}: {len(fields)} fields, {len(spec.columns)} declared")
    converted = [
        lenient_column(F.col(f"`{src}`"), target).alias(target.name)
        for src, target in zip(fields, spec.columns)
    ]
    return df.select(converted + [F.col(k) for k in keep])
