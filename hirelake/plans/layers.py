"""Layer refreshes: raw -> bronze -> silver -> gold -> marts, stored in a lake.

Every layer is read from the stored layer below it.  The datasets of one
layer do not depend on each other, so their writes are submitted together
from driver threads and share the cluster; layers run in order.  Row counts
come from observations on the writes themselves.

Weekly datasets are refreshed for a range of weeks with one write per
dataset, never a loop over weeks: the range is one filter on the bare time
column, each row gets its week label, and a dynamic partition overwrite
replaces exactly the weeks in range.  Weeks in range that end up with no
rows are cleared.  Every step is idempotent, so a backfill that stopped part
way is finished by running it again over the same range.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirelake.functions.weeks import mondays, parse_monday, week_bounds_ms, week_start_of, week_start_sql
from hirelake.operators import bronze as b
from hirelake.operators import gold as g
from hirelake.operators import ingest
from hirelake.operators import marts as m
from hirelake.operators import silver as s
from hirelake.plans import model
from hirelake.schemas import POSTINGS_PAY_COLUMNS, RAW_TABLES, SNAPSHOT_TABLES, WEEKLY_TABLES
from hirelake.session import run_concurrently
from hirelake.sinks.catalog import register_tables
from hirelake.sinks.files import WEEK_COLUMN, WriteResult, path_exists
from hirelake.sinks.write_log import Written
from hirelake.sources.lake import Lake
from hirelake.sources.tables import RawTables

REPORT_SCHEMA = "layer string, table_name string, rows bigint"

# Gold datasets that come from unpartitioned tables only.
STATIC_GOLD = tuple(n for n in model.GOLD_INPUTS if n not in ("fact_postings", "dim_employee_counts"))
STATIC_SILVER = tuple(n for n, (t, _) in s.CLEANERS.items() if t in SNAPSHOT_TABLES)

# Weekly datasets per source table, in layer order.
WEEKLY_DATASETS = {
    "postings": ("bronze_postings", "silver_postings", "gold_postings"),
    "employee_counts": ("bronze_employee_counts", "silver_employee_counts", "gold_employee_counts"),
}
_WEEKLY_GOLD = {"postings": "fact_postings", "employee_counts": "dim_employee_counts"}
# Layer and table name of each weekly dataset, as in the reports of whole-table refreshes.
WEEKLY_LABELS = {
    dataset: label
    for table, datasets in WEEKLY_DATASETS.items()
    for dataset, label in zip(
        datasets, (("bronze", table), ("silver", s.WEEKLY_SILVER[table]), ("gold", _WEEKLY_GOLD[table]))
    )
}
GOLD_POSTINGS_SCHEMA = StructType([f for f in RAW_TABLES["postings"].schema.fields if f.name not in POSTINGS_PAY_COLUMNS])


def _report(spark: SparkSession, written: list[Written]) -> DataFrame:
    return spark.createDataFrame([(w.layer, w.table_name, w.rows) for w in written], REPORT_SCHEMA)


def _write_all(lake: Lake, layer: str, frames: dict[str, Callable[[], DataFrame]]) -> list[Written]:
    def task(name: str, build: Callable[[], DataFrame]) -> Callable[[], Written]:
        def run() -> Written:
            result = lake.write(layer, name, build())
            return Written(layer, name, result.rows, result.columns)

        return run

    return run_concurrently([task(n, f) for n, f in frames.items()])


# whole-table layers
def write_bronze(raw: RawTables, lake: Lake, tables: tuple[str, ...]) -> list[Written]:
    """Exact copies of the named raw tables, each replacing its earlier copy."""
    return _write_all(lake, "bronze", {t: (lambda t=t: raw[t]) for t in tables})


def write_silver(lake: Lake, names: tuple[str, ...]) -> list[Written]:
    """Silver datasets cleaned from the stored bronze copies."""

    def bronze(table: str) -> DataFrame:
        return lake.read("bronze", table, RAW_TABLES[table].schema)

    return _write_all(lake, "silver", {n: (lambda n=n: model.silver_table(bronze, n)) for n in names})


def write_gold(lake: Lake, names: tuple[str, ...]) -> list[Written]:
    """Gold datasets modelled from the stored silver datasets."""

    def silver(name: str) -> DataFrame:
        return lake.read("silver", name)

    return _write_all(lake, "gold", {n: (lambda n=n: model.gold_table(silver, n)) for n in names})


def write_marts(
    lake: Lake, database: str | None = None, gold: Callable[[str], DataFrame] | None = None
) -> list[Written]:
    """The seven marts, each replacing its earlier table.

    `gold(name)` gives a gold table; by default it is read from the lake.  With
    a database name, each mart is also registered as a catalog table of that
    database over its stored folder.
    """
    gold = gold or (lambda name: lake.read("gold", name))
    written = _write_all(lake, "mart", {n: (lambda n=n: m.build_mart(n, gold)) for n in m.MART_INPUTS})
    if database:
        register_tables(lake.spark, database, {w.table_name: lake.path("mart", w.table_name) for w in written})
    return written


def refresh_static_layers(raw: RawTables, lake: Lake) -> DataFrame:
    """Bronze, silver and gold of the unpartitioned tables: 25 datasets."""
    written = write_bronze(raw, lake, SNAPSHOT_TABLES)
    written += write_silver(lake, STATIC_SILVER)
    written += write_gold(lake, STATIC_GOLD)
    return _report(raw.spark, written)


def full_refresh(raw: RawTables, lake: Lake, database: str | None = None) -> DataFrame:
    """Every layer from the raw tables to the marts: 38 datasets in layer order."""
    written = write_bronze(raw, lake, SNAPSHOT_TABLES + WEEKLY_TABLES)
    written += write_silver(lake, model.SILVER_NAMES)
    written += write_gold(lake, tuple(model.GOLD_INPUTS))
    written += write_marts(lake, database)
    return _report(raw.spark, written)


def write_gold_from_raw(raw: RawTables, lake: Lake, names: tuple[str, ...]) -> list[Written]:
    """Gold datasets modelled straight from the raw tables, one lazy plan each."""

    def source(table: str) -> DataFrame:
        return raw[table]

    return _write_all(lake, "gold", {n: (lambda n=n: model.gold_from_raw(source, n)) for n in names})


def build_marts(raw: RawTables, lake: Lake, database: str | None = None) -> DataFrame:
    """Store the gold tables the marts read, then the seven marts; report mart rows."""
    write_gold_from_raw(raw, lake, model.MART_GOLD_INPUTS)
    written = write_marts(lake, database)
    return raw.spark.createDataFrame([(w.table_name, w.rows) for w in written], "mart string, rows bigint")


# weekly layers
def refresh_weeks(raw: RawTables, lake: Lake, table: str, first: dt.date, last: dt.date) -> list[WriteResult]:
    """Replace weeks first..last of one table's bronze, silver and gold weekly datasets."""
    weeks = mondays(first, last)
    extracted = b.extract_weeks(raw[table], table, weeks[0], weeks[-1])
    return [lake.write_weeks(WEEKLY_DATASETS[table][0], extracted, weeks), *model_weeks(lake, table, weeks)]


def model_weeks(lake: Lake, table: str, weeks: list[dt.date], bronze: DataFrame | None = None) -> list[WriteResult]:
    """Replace the given weeks of a table's silver and gold weekly datasets.

    `bronze` has the bronze rows of these weeks; by default they are read from the lake.
    """
    bronze_name, silver_name, gold_name = WEEKLY_DATASETS[table]
    chosen = F.col(WEEK_COLUMN).isin(weeks)
    stored = bronze is None
    if stored:
        bronze = lake.read_weeks(bronze_name, RAW_TABLES[table].schema).where(chosen)
    _, clean = s.CLEANERS[s.WEEKLY_SILVER[table]]
    silver, in_place = s.without_repeats(clean(bronze))
    # Stored bronze files hold one week each, and so do the rows that stay in place.
    results = [lake.write_weeks(silver_name, silver, weeks, arranged=stored and in_place)]
    stored_silver = lake.read_weeks(silver_name, silver.drop(WEEK_COLUMN).schema).where(chosen)
    gold = model.GOLD_BUILDERS[_WEEKLY_GOLD[table]](stored_silver)
    # Gold only projects silver, whose files already hold one week each.
    return [*results, lake.write_weeks(gold_name, gold, weeks, arranged=True)]


def refresh_week(raw: RawTables, lake: Lake, table: str, week: str | dt.date) -> list[WriteResult]:
    monday = parse_monday(week)
    return refresh_weeks(raw, lake, table, monday, monday)


def week_counts(lake: Lake, datasets: list[str], weeks: list[dt.date]) -> DataFrame:
    """Rows stored per dataset and given week, including weeks with none and datasets not stored yet.

    Only the week partition column is read, so the scans touch file footers
    and no data pages; all datasets are counted by one aggregation.
    """
    spark = lake.spark
    stored = [
        spark.read.schema(f"{WEEK_COLUMN} date")
        .parquet(lake.path("weekly", d))
        .where(F.col(WEEK_COLUMN).isin(weeks))
        .select(F.lit(d).alias("dataset"), WEEK_COLUMN)
        for d in datasets
        if path_exists(spark, lake.path("weekly", d))
    ]
    nothing = spark.createDataFrame([], f"dataset string, {WEEK_COLUMN} date")
    rows = reduce(DataFrame.unionByName, stored, nothing)
    counts = rows.groupBy("dataset", WEEK_COLUMN).agg(F.count(F.lit(1)).alias("rows"))
    grid = spark.createDataFrame([(d, w) for d in datasets for w in weeks], f"dataset string, {WEEK_COLUMN} date")
    return (
        grid.join(counts, ["dataset", WEEK_COLUMN], "left")
        .select("dataset", WEEK_COLUMN, F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
        .orderBy("dataset", WEEK_COLUMN)
    )


# A row without weeks closes the log of the runs before it.
PROGRESS_SCHEMA = "run string, source bigint, first_week date, last_week date"


def _progress_path(lake: Lake, progress: str) -> str:
    return lake.path("weekly", f"_progress/{progress}")


def _source_state(raw: RawTables) -> int:
    """A digest of the files behind the weekly tables: their paths, sizes and times of change."""
    files = [
        raw[t].select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        for t in WEEKLY_TABLES
    ]
    return reduce(DataFrame.union, files).agg(F.expr("coalesce(bit_xor(xxhash64(*)), 0)")).first()[0]


def _unfinished_run(lake: Lake, progress: str, source: int) -> tuple[str, set[tuple[dt.date, dt.date]]]:
    """The open run of a named backfill over the same source files and its finished chunks, or a new run."""
    path = _progress_path(lake, progress)
    rows = lake.spark.read.schema(PROGRESS_SCHEMA).parquet(path).collect() if path_exists(lake.spark, path) else []
    closed = {r["run"] for r in rows if r["first_week"] is None}
    open_rows = [r for r in rows if r["run"] not in closed and r["source"] == source]
    if not open_rows:
        return uuid.uuid4().hex, set()
    run = open_rows[0]["run"]
    return run, {(r["first_week"], r["last_week"]) for r in open_rows if r["run"] == run}


def week_backfill(
    raw: RawTables,
    lake: Lake,
    first: str | dt.date,
    last: str | dt.date,
    chunk_weeks: int | None = None,
    progress: str | None = None,
) -> DataFrame:
    """Refresh weeks first..last in the six weekly datasets; report rows per dataset and week.

    By default the range is one chunk: one write per dataset.  With
    chunk_weeks, the range is refreshed in chunks of that many weeks, still
    one write per dataset per chunk; with a progress name, each finished
    chunk is logged in the lake.  If the run is cut off, the next one under
    the same name skips finished chunks and redoes the rest, including a chunk
    left half written.  A run that reaches its end closes its log, and changed
    source files void it, so later runs do all their weeks.  Chunks are aligned on `first`, so a rerun over the same
    range sees the same chunks.
    """
    first, last = parse_monday(first), parse_monday(last)
    weeks = mondays(first, last)
    size = chunk_weeks or len(weeks)
    chunks = [weeks[i : i + size] for i in range(0, len(weeks), size)]
    source = _source_state(raw) if progress else 0
    run, done = _unfinished_run(lake, progress, source) if progress else ("", set())

    def log(chunk_range: tuple[dt.date | None, dt.date | None]) -> None:
        row = lake.spark.createDataFrame([(run, source, *chunk_range)], PROGRESS_SCHEMA)
        row.write.mode("append").parquet(_progress_path(lake, progress))

    for chunk in chunks:
        key = (chunk[0], chunk[-1])
        if key in done:
            continue
        run_concurrently([lambda t=t: refresh_weeks(raw, lake, t, chunk[0], chunk[-1]) for t in WEEKLY_TABLES])
        if progress:
            log(key)
    if progress:
        log((None, None))
    datasets = [d for t in WEEKLY_TABLES for d in WEEKLY_DATASETS[t]]
    return week_counts(lake, datasets, weeks)


# raw load and audits
def load_raw(raw: RawTables, lake: Lake) -> DataFrame:
    """Enforce each declared primary key (first row wins), store the loaded tables, report counts."""
    spark = raw.spark

    def task(name: str) -> Callable[[], tuple[str, int, int, int]]:
        def run() -> tuple[str, int, int, int]:
            rows_read = raw[name].count()
            loaded = lake.write("loaded", name, ingest.load_table(raw.ordered(name), RAW_TABLES[name])).rows
            return (name, rows_read, loaded, rows_read - loaded)

        return run

    rows = run_concurrently([task(n) for n in RAW_TABLES])
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_loaded bigint, rows_skipped bigint")


def write_silver_with_metrics(raw: RawTables, lake: Lake) -> DataFrame:
    """Write the eleven silver datasets from raw tables; record name, rows and columns per write."""
    results = run_concurrently(
        [
            (lambda n=n: (n, lake.write("silver", n, model.silver_table(lambda t: raw[t], n))))
            for n in model.SILVER_NAMES
        ]
    )
    rows = [(n, r.rows, ",".join(r.columns)) for n, r in results]
    return raw.spark.createDataFrame(rows, "table_name string, records bigint, columns string")


# serving copies
SERVING_NAMES = {
    "job_skills": "dim_job_skills",
    "job_industries": "dim_job_industries",
    "company_industries": "dim_company_industries",
    "job_benefits": "dim_job_benefits",
    "job_salaries": "dim_job_salaries",
    "company_specialities": "dim_company_specialities",
    "employee_counts": "dim_employee_counts",
    "companies": "fact_companies",
    "postings": "fact_postings",
}
# Serving tables written week-partitioned, with the millisecond time column that places each row.
SERVING_WEEKLY = {"postings": "original_listed_time", "employee_counts": "time_recorded"}


def publish_serving(lake: Lake, first: dt.date, last: dt.date) -> DataFrame:
    """Copy the stored gold tables to serving names without their layer prefixes.

    Postings and employee counts are written week-partitioned (the weekly
    datasets' layout), with rows outside the calendar kept under a NULL week
    so every gold row is served; the rest are replaced whole.
    """
    def task(serving: str, source: str) -> Callable[[], tuple[str, str, int]]:
        def run() -> tuple[str, str, int]:
            gold = lake.read("gold", source)
            if serving in SERVING_WEEKLY:
                weekly = gold.withColumn(WEEK_COLUMN, week_start_of(F.col(SERVING_WEEKLY[serving])))
                written = lake.write_weeks(f"serving_{serving}", weekly, mondays(first, last), whole=True)
            else:
                written = lake.write("serving", serving, gold)
            return (serving, source, written.rows)

        return run

    rows = run_concurrently([task(k, v) for k, v in SERVING_NAMES.items()])
    return lake.spark.createDataFrame(rows, "table_name string, source_table string, rows bigint")


# DuckDB reference SQL over the raw tables for the reports of the refresh jobs.
def _counts_sql(rows: list[tuple[tuple[str, ...], str]], labels: tuple[str, ...]) -> str:
    """One report row per dataset: its labels and the row count of its SQL."""
    parts = []
    for values, sql in rows:
        cols = ", ".join(f"'{v}' AS {name}" for v, name in zip(values, labels))
        parts.append(f"SELECT {cols}, (SELECT COUNT(*) FROM ({sql}) q) AS rows")
    return "\nUNION ALL\n".join(parts)


_MART_SQL_BY_NAME = m.MART_SQL
_BRONZE_SQL = {t: f"SELECT * FROM {t}" for t in RAW_TABLES}

BRONZE_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows_written, '{','.join(RAW_TABLES[t].names)}' AS columns FROM {t}"
    for t in SNAPSHOT_TABLES
)

STATIC_LAYERS_REFRESH_SQL = _counts_sql(
    [(("bronze", t), _BRONZE_SQL[t]) for t in SNAPSHOT_TABLES]
    + [(("silver", n), s.SILVER_SQL[n]) for n in STATIC_SILVER]
    + [(("gold", n), g.GOLD_SQL[n]) for n in STATIC_GOLD],
    ("layer", "table_name"),
)

FULL_REFRESH_SQL = _counts_sql(
    [(("bronze", t), _BRONZE_SQL[t]) for t in SNAPSHOT_TABLES + WEEKLY_TABLES]
    + [(("silver", n), q) for n, q in s.SILVER_SQL.items()]
    + [(("gold", n), q) for n, q in g.GOLD_SQL.items()]
    + [(("mart", n), q) for n, q in _MART_SQL_BY_NAME.items()],
    ("layer", "table_name"),
)

MARTS_BUILD_SQL = _counts_sql([((n,), q) for n, q in _MART_SQL_BY_NAME.items()], ("mart",))

WRITE_METRICS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, (SELECT COUNT(*) FROM ({q}) c) AS records, "
    f"'{','.join(model.silver_columns(n))}' AS columns"
    for n, q in s.SILVER_SQL.items()
)

WAREHOUSE_PUBLISH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{serving}' AS table_name, '{source}' AS source_table, (SELECT COUNT(*) FROM ({g.GOLD_SQL[source]}) c) AS rows"
    for serving, source in SERVING_NAMES.items()
)

_DEFAULT_WEEK = dt.date(2024, 1, 1)
_PW_LOW, _PW_HIGH = week_bounds_ms(_DEFAULT_WEEK)
_EW_LOW, _EW_HIGH = week_bounds_ms(_DEFAULT_WEEK, 1000)

WEEKLY_POSTINGS_REFRESH_SQL = f"""
SELECT {', '.join(g.FACT_POSTINGS_COLUMNS)}, DATE '{_DEFAULT_WEEK}' AS week_start
FROM (
  SELECT DISTINCT {s.SILVER_POSTINGS_COLUMNS_SQL} FROM postings
  WHERE company_name IS NOT NULL AND company_name <> ''
    AND original_listed_time BETWEEN {_PW_LOW} AND {_PW_HIGH}
) w
"""

WEEKLY_EMPLOYEE_COUNTS_REFRESH_SQL = f"""
SELECT DISTINCT company_id, employee_count, follower_count, time_recorded * 1000 AS time_recorded,
  DATE '{_DEFAULT_WEEK}' AS week_start
FROM employee_counts WHERE time_recorded BETWEEN {_EW_LOW} AND {_EW_HIGH}
"""

_BF_FIRST, _BF_LAST = dt.date(2023, 1, 2), dt.date(2024, 12, 23)
_BF_P_LOW, _ = week_bounds_ms(_BF_FIRST)
_, _BF_P_HIGH = week_bounds_ms(_BF_LAST)
_BF_E_LOW, _ = week_bounds_ms(_BF_FIRST, 1000)
_, _BF_E_HIGH = week_bounds_ms(_BF_LAST, 1000)
_P_IN_RANGE = f"original_listed_time BETWEEN {_BF_P_LOW} AND {_BF_P_HIGH}"
_E_IN_RANGE = f"time_recorded BETWEEN {_BF_E_LOW} AND {_BF_E_HIGH}"
_P_WEEK = week_start_sql("original_listed_time")
_E_WEEK = week_start_sql("time_recorded", 1000)

# Rows per weekly dataset and week over the whole calendar, including empty weeks.
WEEK_BACKFILL_SQL = f"""
WITH weeks AS (
  SELECT CAST(range AS DATE) AS week_start
  FROM range(DATE '{_BF_FIRST}', DATE '{_BF_LAST + dt.timedelta(days=7)}', INTERVAL 7 DAY)
),
silver_p AS (
  SELECT DISTINCT {s.SILVER_POSTINGS_COLUMNS_SQL} FROM postings
  WHERE company_name IS NOT NULL AND company_name <> '' AND {_P_IN_RANGE}
),
silver_e AS (
  SELECT DISTINCT company_id, employee_count, follower_count, time_recorded FROM employee_counts WHERE {_E_IN_RANGE}
),
counts AS (
  SELECT 'bronze_postings' AS dataset, {_P_WEEK} AS week_start, COUNT(*) AS rows
    FROM postings WHERE {_P_IN_RANGE} GROUP BY 2
  UNION ALL SELECT 'silver_postings', {_P_WEEK}, COUNT(*) FROM silver_p GROUP BY 2
  UNION ALL SELECT 'gold_postings', {_P_WEEK}, COUNT(*) FROM silver_p GROUP BY 2
  UNION ALL SELECT 'bronze_employee_counts', {_E_WEEK}, COUNT(*) FROM employee_counts WHERE {_E_IN_RANGE} GROUP BY 2
  UNION ALL SELECT 'silver_employee_counts', {_E_WEEK}, COUNT(*) FROM silver_e GROUP BY 2
  UNION ALL SELECT 'gold_employee_counts', {_E_WEEK}, COUNT(*) FROM silver_e GROUP BY 2
),
datasets AS (
  SELECT * FROM (VALUES ('bronze_postings'), ('silver_postings'), ('gold_postings'),
    ('bronze_employee_counts'), ('silver_employee_counts'), ('gold_employee_counts')) d(dataset)
)
SELECT d.dataset, w.week_start, COALESCE(c.rows, 0) AS rows
FROM datasets d CROSS JOIN weeks w
LEFT JOIN counts c ON c.dataset = d.dataset AND c.week_start = w.week_start
ORDER BY d.dataset, w.week_start
"""
