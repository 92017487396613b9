"""Raw ingest: keyed load, lenient conversion, the postings repair and orphan reports.

A keyed SQL load keeps the first row per primary key in file order and skips
later ones.  Here the first position of each repeated key is found with an
aggregation over keys and positions alone, and the rows at later positions are
taken out.  These are few in usual tables: their positions are counted and then
broadcast, and whole rows are not shuffled at all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hirelake.functions.coerce import lenient_select
from hirelake.schemas import FOREIGN_KEYS, POSTINGS, TableSpec
from hirelake.session import broadcast_if_few
from hirelake.sources.tables import ROW_FILE, ROW_INDEX

# String keys compare as the source database does: ignoring case and accents,
# while spaces, CR and LF still count.
KEY_COLLATION = "UNICODE_CI_AI"
ORDER_COLUMNS = (ROW_FILE, ROW_INDEX)


def _key_expr(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, StringType):
        return F.collate(c, KEY_COLLATION)
    return c


def first_per_key(ordered: DataFrame, key: tuple[str, ...], columns: list[str] | None = None) -> DataFrame:
    """The first row, in table order, of every key; rows with a NULL key are skipped.

    `ordered` carries the row-order columns of `read_table_in_order`.
    """
    columns = columns or [c for c in ordered.columns if c not in ORDER_COLUMNS]
    keyed = ordered.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key]))
    keyed = keyed.withColumn("_place", F.struct(*ORDER_COLUMNS))
    names = [f"_key{i}" for i in range(len(key))]
    places = keyed.select("_place", *[_key_expr(keyed, k).alias(name) for k, name in zip(key, names)])
    repeated = places.groupBy(*names).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    skipped, _ = broadcast_if_few(places.join(repeated, names).where("_place > _first").select("_place"))
    return keyed.join(skipped, "_place", "left_anti").select(*columns)


def load_table(ordered: DataFrame, spec: TableSpec) -> DataFrame:
    """A raw table after its declared primary key is enforced, types unchanged."""
    return first_per_key(ordered, spec.key, spec.names)


def coerce_postings_patch(patch: DataFrame, keep_order: bool = False) -> DataFrame:
    """The repair file's text fields converted to the postings types, by position."""
    keep = ORDER_COLUMNS if keep_order else ()
    return lenient_select(patch, POSTINGS, keep=keep)


def repair_postings(base: DataFrame, patch: DataFrame) -> DataFrame:
    """Apply a repair file to loaded postings.

    Both inputs hold one row per job_id.  Where the patch has the job_id, all
    other columns take the patch's values, blanks included; patch rows for
    unknown jobs are not inserted.  One left join on job_id, no union.
    """
    others = [c for c in POSTINGS.names if c != "job_id"]
    p = patch.select([F.col(c).alias(f"_patch_{c}") for c in POSTINGS.names])
    joined = base.join(p, base["job_id"] == p["_patch_job_id"], "left")
    matched = F.col("_patch_job_id").isNotNull()
    return joined.select(
        base["job_id"],
        *[F.when(matched, F.col(f"_patch_{c}")).otherwise(base[c]).alias(c) for c in others],
    )


def fk_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose foreign key matches no parent key, per declared foreign key.

    Orphans are reported, never removed.  NULL keys are never orphans; strings
    compare exactly.  All ten reports are one plan.
    """
    reports = []
    for fk in FOREIGN_KEYS:
        child = tables[fk.child_table].select(F.col(fk.child_column).alias("_k")).where(F.col("_k").isNotNull())
        parent = tables[fk.parent_table].select(F.col(fk.parent_column).alias("_k")).distinct()
        orphans = child.join(parent, "_k", "left_anti")
        reports.append(
            orphans.agg(
                F.count(F.lit(1)).alias("orphan_rows"),
                F.count_distinct("_k").alias("orphan_keys"),
            ).select(
                F.lit(fk.child_table).alias("child_table"),
                F.lit(fk.child_column).alias("child_column"),
                F.lit(fk.parent_table).alias("parent_table"),
                "orphan_rows",
                "orphan_keys",
            )
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out



# DuckDB reference SQL over the raw tables.
def _orphans_sql(child: str, column: str, parent: str, parent_column: str) -> str:
    return f"""
SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table,
  COUNT(*) AS orphan_rows, COUNT(DISTINCT c.{column}) AS orphan_keys
FROM {child} c
WHERE c.{column} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_column} = c.{column})"""


FK_ORPHANS_SQL = "\nUNION ALL".join(
    _orphans_sql(fk.child_table, fk.child_column, fk.parent_table, fk.parent_column) for fk in FOREIGN_KEYS
)

_SQL_TYPES = {"bigint": "BIGINT", "int": "INTEGER", "tinyint": "TINYINT", "decimal(15,2)": "DECIMAL(15,2)"}


def _lenient_sql(c: str, dtype: str, length: int | None) -> str:
    blank = f"({c} IS NULL OR {c} = '' OR {c} = '\\N')"
    if dtype == "string":
        value = c if length is None else f"substring({c}, 1, {length})"
        return f"CASE WHEN {blank} THEN '' ELSE {value} END"
    scale = 2 if dtype.startswith("decimal") else 0
    target = _SQL_TYPES[dtype]
    parsed = f"TRY_CAST(TRY_CAST({c} AS DECIMAL(38,{scale})) AS {target})"
    return f"CASE WHEN {blank} THEN CAST(0 AS {target}) ELSE COALESCE({parsed}, CAST(0 AS {target})) END"


LOAD_COERCE_PATCH_COLUMNS_SQL = ",\n  ".join(
    f"{_lenient_sql(c.name, c.dtype.simpleString(), c.length)} AS {c.name}" for c in POSTINGS.columns
)

LOAD_COERCE_PATCH_SQL = f"SELECT\n  {LOAD_COERCE_PATCH_COLUMNS_SQL}\nFROM postings_patch"
