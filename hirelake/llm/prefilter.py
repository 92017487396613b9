"""Rows that a join on an id would drop, left out before they are shuffled for it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24


def possible_matches(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose `key` may be among those of `ids`: all that are, and some others.

    `ids` is reduced to one bit per hash, so what is broadcast is bounded,
    whatever its size, and `rows` stay where they are.  A join is still needed
    for the exact answer: an inner join with distinct ids, as Spark moves a semi
    join ahead of this filter.
    """
    place = F.pmod(F.xxhash64(key), F.lit(BITS))
    marked = ids.where(F.col(key).isNotNull()).select(place.alias("_place"))
    words = marked.groupBy(F.shiftright("_place", 6).alias("_word")).agg(F.expr("bit_or(shiftleft(1L, int(_place % 64)))").alias("_bits"))
    known = F.getbit("_bits", (F.col("_place") % 64).cast("int")) == 1
    placed = rows.withColumn("_place", place).withColumn("_word", F.shiftright("_place", 6))
    return placed.join(F.broadcast(words), "_word").where(known).select(*rows.columns)
