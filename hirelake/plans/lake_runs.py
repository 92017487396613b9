"""Runs over a lake that lasts: scheduled refreshes and deliveries that come late.

A lake keeps its datasets under fixed names, and every run adds to its write
log.  Each run can be repeated, also after a stop: the result is the same.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirelake.functions.weeks import mondays, parse_monday, week_bounds_ms, week_start_of
from hirelake.operators.bronze import extract_weeks
from hirelake.operators.marts import MART_SQL
from hirelake.operators.silver import row_digest
from hirelake.plans import layers
from hirelake.schemas import RAW_TABLES, SNAPSHOT_TABLES, WEEKLY_TABLES
from hirelake.session import run_concurrently
from hirelake.sinks.files import WEEK_COLUMN, WriteResult, path_exists
from hirelake.sinks.write_log import WriteLog
from hirelake.sources.lake import Lake
from hirelake.sources.tables import RawTables


def _log_weeks(log: WriteLog, lake: Lake, table: str, weeks: list[dt.date], results: list[WriteResult]) -> None:
    """Log one row per weekly dataset of `table` and week, also for weeks without rows."""
    names = layers.WEEKLY_DATASETS[table]
    labels = [
        (dataset, *layers.WEEKLY_LABELS[dataset], ",".join(c for c in result.columns if c != WEEK_COLUMN))
        for dataset, result in zip(names, results)
    ]
    labelled = lake.spark.createDataFrame(labels, "dataset string, layer string, table_name string, columns string")
    log.add(layers.week_counts(lake, list(names), weeks).join(labelled, "dataset"))


def refresh_week(raw: RawTables, lake: Lake, table: str, week: str | dt.date) -> None:
    """Replace one week of a table in bronze, silver and gold, and log the three writes."""
    monday = parse_monday(week)
    log = WriteLog(lake)
    _log_weeks(log, lake, table, [monday], layers.refresh_weeks(raw, lake, table, monday, monday))


def scheduled_run(raw: RawTables, lake: Lake, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Bring a lake up to date and return its write log.

    The unpartitioned tables are replaced whole in every layer, the weekly
    ones for the weeks first..last only, and the marts are rebuilt from the
    postings of every week that the lake holds.
    """
    weeks, log = mondays(parse_monday(first), parse_monday(last)), WriteLog(lake)
    log.add_whole(layers.write_bronze(raw, lake, SNAPSHOT_TABLES))
    log.add_whole(layers.write_silver(lake, layers.STATIC_SILVER))
    log.add_whole(layers.write_gold(lake, layers.STATIC_GOLD))
    refreshed = run_concurrently([lambda t=t: layers.refresh_weeks(raw, lake, t, weeks[0], weeks[-1]) for t in WEEKLY_TABLES])
    for table, results in zip(WEEKLY_TABLES, refreshed):
        _log_weeks(log, lake, table, weeks, results)

    def gold(name: str) -> DataFrame:
        if name == "fact_postings":
            return lake.read_weeks("gold_postings", layers.GOLD_POSTINGS_SCHEMA).drop(WEEK_COLUMN)
        return lake.read("gold", name)

    log.add_whole(layers.write_marts(lake, gold=gold))
    return log.read()


def _complete(lake: Lake, path: str) -> bool:
    return path_exists(lake.spark, f"{path}/_SUCCESS")


def take_delivery(lake: Lake, table: str, delivery: DataFrame, name: str) -> DataFrame:
    """Add a delivery of a weekly table to the stored weeks that it touches; report rows per such week.

    Rows in no week are left out.  All other weeks keep their files.  Bronze
    gains exactly the delivered rows, repeats included, and silver and gold of
    the touched weeks are made anew from it.

    The lake records each delivery under its name, and one that was taken in
    before changes nothing.  The new bronze weeks are first written in full
    beside the old ones.  If a run stops before that is done, nothing has changed
    and the next one starts afresh; if it stops later, the next one goes on from
    that copy.  Finish a delivery that was cut off before other runs refresh
    the same weeks.
    """
    spark, spec = lake.spark, RAW_TABLES[table]
    folder = lake.path("deliveries", f"{table}/{name}")
    arrived, before, staged, report = (f"{folder}/{part}" for part in ("arrived", "before", "weeks", "report"))
    if _complete(lake, report):
        return spark.read.parquet(report)
    bronze, _, gold = layers.WEEKLY_DATASETS[table]
    if not _complete(lake, staged):
        week = week_start_of(F.col(spec.time_column), spec.time_unit_ms)
        rows = delivery.select(*spec.names, week.alias(WEEK_COLUMN)).where(F.col(WEEK_COLUMN).isNotNull())
        rows.groupBy(WEEK_COLUMN).agg(F.count(F.lit(1)).alias("bronze_added")).write.mode("overwrite").parquet(arrived)
    weeks = sorted(r[0] for r in spark.read.parquet(arrived).select(WEEK_COLUMN).collect())
    if not _complete(lake, staged):
        layers.week_counts(lake, [bronze, gold], weeks).write.mode("overwrite").parquet(before)
        if path_exists(spark, lake.path("weekly", bronze)):
            rows = rows.unionByName(lake.read_weeks(bronze, spec.schema).where(F.col(WEEK_COLUMN).isin(weeks)))
        rows.hint("rebalance", WEEK_COLUMN).write.mode("overwrite").partitionBy(WEEK_COLUMN).option(
            "partitionOverwriteMode", "static"
        ).parquet(staged)
    if weeks:
        merged = spark.read.schema(f"{spec.schema.toDDL()}, {WEEK_COLUMN} DATE").parquet(staged)
        results = [lake.write_weeks(bronze, merged, weeks, arranged=True), *layers.model_weeks(lake, table, weeks)]
        _log_weeks(WriteLog(lake), lake, table, weeks, results)

    def rows_of(counts: DataFrame, dataset: str, column: str) -> DataFrame:
        return counts.where(F.col("dataset") == dataset).select(WEEK_COLUMN, F.col("rows").alias(column))

    stored = spark.read.parquet(before)
    gains = (
        rows_of(stored, bronze, "bronze_before")
        .join(spark.read.parquet(arrived), WEEK_COLUMN)
        .join(rows_of(stored, gold, "gold_before"), WEEK_COLUMN)
        .join(rows_of(layers.week_counts(lake, [gold], weeks), gold, "gold_after"), WEEK_COLUMN)
    )
    gains.coalesce(1).write.mode("overwrite").parquet(report)
    return spark.read.parquet(report)


def follow_source(lake: Lake, table: str, source: DataFrame, key: str = "job_id") -> DataFrame:
    """Bring the stored weeks of a table in line with its changed source; report the weeks that differed.

    Rows are compared by a digest, so NULL differs from an empty text and
    from 0.  Only weeks in which rows changed, came or went are replaced, and a
    week that lost all its rows is stored empty.  Bronze is written last: until
    it is, a run that stopped leaves the difference in place and the next run
    finds it again.
    """
    spec, (bronze, _, gold) = RAW_TABLES[table], layers.WEEKLY_DATASETS[table]
    week = week_start_of(F.col(spec.time_column), spec.time_unit_ms)
    rows = source.select(*spec.names, week.alias(WEEK_COLUMN)).where(F.col(WEEK_COLUMN).isNotNull())
    stored = lake.read_weeks(bronze, spec.schema)

    def digests(df: DataFrame, sign: int) -> DataFrame:
        return df.select(WEEK_COLUMN, key, row_digest(df.select(*spec.names)).alias("row"), F.lit(sign).alias("n"))

    changed = (
        digests(rows, 1)
        .unionByName(digests(stored, -1))
        .groupBy(WEEK_COLUMN, key, "row")
        .agg(F.sum("n").alias("n"))
        .where("n != 0")
        .groupBy(WEEK_COLUMN)
        .agg(F.count_distinct(key).alias("changed"))
    )
    changes = {r[0]: r[1] for r in changed.collect()}  # at most one entry per week
    weeks = sorted(changes)

    def counted(dataset: str) -> dict[dt.date, int]:
        return {r[WEEK_COLUMN]: r["rows"] for r in layers.week_counts(lake, [dataset], weeks).collect()}

    before = counted(bronze)
    if weeks:
        fresh = rows.where(F.col(WEEK_COLUMN).isin(weeks))
        modelled = layers.model_weeks(lake, table, weeks, fresh)
        _log_weeks(WriteLog(lake), lake, table, weeks, [lake.write_weeks(bronze, fresh, weeks), *modelled])
    after, served = counted(bronze), counted(gold)
    report = [(w, before[w], after[w], changes[w], served[w]) for w in weeks]
    names = ("bronze_before", "bronze_after", f"changed_{key.removesuffix('_id')}s", "gold_after")
    return lake.spark.createDataFrame(report, f"{WEEK_COLUMN} date, {', '.join(f'{n} bigint' for n in names)}")


COLUMNS_SCHEMA = "dataset string, position int, name string, type string"


def stored_columns(lake: Lake, dataset: str) -> dict[str, str]:
    """Names and types of all columns that a growing weekly dataset has had, in the order in which they came."""
    path = lake.path("log", "columns")
    if not path_exists(lake.spark, path):
        return {}
    known = lake.spark.read.schema(COLUMNS_SCHEMA).parquet(path).where(F.col("dataset") == dataset)
    return {r["name"]: r["type"] for r in known.distinct().orderBy("position").collect()}


def copy_weeks(lake: Lake, table: str, source: DataFrame, first: str | dt.date, last: str | dt.date) -> WriteResult:
    """Store the weeks first..last of a source as they are, with all columns that the source has.

    Columns go by name.  New ones are recorded and stored from then on.  If the
    source lacks a stored column or has it with another type, nothing is written
    and the error names it.
    """
    dataset = layers.WEEKLY_DATASETS[table][0]
    known, given = stored_columns(lake, dataset), {f.name: f.dataType.simpleString() for f in source.schema.fields}
    lost = [name for name in known if name not in given]
    retyped = [f"{name} ({known[name]}, now {given[name]})" for name in known if name in given and known[name] != given[name]]
    if lost or retyped:
        raise ValueError(f"{table}: source lacks stored columns {lost} and has other types for {retyped}")
    new = [(dataset, len(known) + i, name, given[name]) for i, name in enumerate(n for n in given if n not in known)]
    if new:
        rows = lake.spark.createDataFrame(new, COLUMNS_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(lake.path("log", "columns"))
    weeks = mondays(parse_monday(first), parse_monday(last))
    return lake.write_weeks(dataset, extract_weeks(source, table, weeks[0], weeks[-1]), weeks)


def read_copied_weeks(lake: Lake, table: str) -> DataFrame:
    """All stored weeks of a source copied with copy_weeks; columns that a week lacks are NULL."""
    dataset = layers.WEEKLY_DATASETS[table][0]
    schema = ", ".join(f"`{name}` {kind}" for name, kind in stored_columns(lake, dataset).items())
    return lake.read_weeks(dataset, StructType.fromDDL(schema))


# DuckDB reference SQL over the raw tables: the log, without its columns, after a first run up to the last week
# but one of the calendar and a second run over the last week.
_LAST = dt.date(2024, 12, 23)
_LABELS = ", ".join(f"('{dataset}', '{layer}', '{name}')" for dataset, (layer, name) in layers.WEEKLY_LABELS.items())


def _whole_sql(run: int, last: dt.date) -> str:
    """One run's rows of the datasets written whole; marts see the postings of the calendar up to `last`."""
    low, high = week_bounds_ms(dt.date(2023, 1, 2))[0], week_bounds_ms(last)[1]
    postings = f"postings AS (SELECT * FROM main.postings WHERE original_listed_time BETWEEN {low} AND {high})"
    marts = [
        f"SELECT 'mart' AS layer, '{name}' AS table_name, (SELECT COUNT(*) FROM (WITH {postings} SELECT * FROM ({sql}) m) c) AS rows"
        for name, sql in MART_SQL.items()
    ]
    return f"SELECT {run} AS run, *, NULL AS week_start FROM ({' UNION ALL '.join([layers.STATIC_LAYERS_REFRESH_SQL, *marts])}) w{run}"


LAKE_SCHEDULED_RUN_SQL = f"""
SELECT run, layer, table_name, week_start, rows FROM (
  {_whole_sql(1, _LAST - dt.timedelta(days=7))}
  UNION ALL BY NAME {_whole_sql(2, _LAST)}
  UNION ALL BY NAME
  SELECT CASE WHEN week_start = DATE '{_LAST}' THEN 2 ELSE 1 END AS run, layer, table_name, rows, week_start
  FROM ({layers.WEEK_BACKFILL_SQL}) b JOIN (VALUES {_LABELS}) l(dataset, layer, table_name) USING (dataset)
) log
"""
