"""Runnable jobs over a folder of raw tables.

Each job takes a session and the folder holding the raw Parquet tables
(`<folder>/<table>.parquet`) and returns a DataFrame.  Jobs whose purpose is to
store datasets write them into a fresh run folder of the lake (see
`hirelake.session`) and return what was stored, read back; the others are lazy
plans over the raw tables.  Weekly jobs default to the week of 2024-01-01;
range jobs default to the whole calendar of the postings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from hirelake.functions.weeks import mondays, parse_monday
from hirelake.operators import analysis, companies, components, demand, estimate, forecast, hiring, ingest, pay_model, sketches, titles
from hirelake.operators import bronze as b
from hirelake.operators import marts as m
from hirelake.operators import silver as silver_ops
from hirelake.plans import lake_runs, layers, model
from hirelake.schemas import POSTINGS_PAY_COLUMNS, RAW_TABLES, SNAPSHOT_TABLES
from hirelake.session import run_folder
from hirelake.sinks.schema import conform, schema_mapping
from hirelake.sinks.tables import upsert_table
from hirelake.sources.lake import Lake
from hirelake.sources.tables import RawTables

DEFAULT_WEEK = dt.date(2024, 1, 1)
CALENDAR_FIRST_WEEK = dt.date(2023, 1, 2)
CALENDAR_LAST_WEEK = dt.date(2024, 12, 23)


def _raw(spark: SparkSession, tables_dir: str) -> RawTables:
    return RawTables(spark, tables_dir)


def _lake(spark: SparkSession, job: str, lake: str | None = None) -> Lake:
    """The given lake, or a new one for this run."""
    return Lake(spark, lake or run_folder(spark, job))


def _silver(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return model.silver_table(lambda t: raw[t], name)


def _gold(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return model.gold_from_raw(lambda t: raw[t], name)


def _gold_written(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    lake = _lake(spark, name)
    df = _gold(spark, tables_dir, name)
    lake.write("gold", name, df)
    return lake.read("gold", name, df.schema)


# silver
def silver_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _silver(spark, tables_dir, "silver_companies")


def silver_company_industries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _silver(spark, tables_dir, "silver_company_industries")


def silver_company_specialities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _silver(spark, tables_dir, "silver_company_specialities")


def silver_employee_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _silver(spark, tables_dir, "silver_employee_counts")


def silver_job_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _silver(spark, tables_dir, "silver_job_skills")


def silver_benefits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _silver(spark, tables_dir, "silver_benefits")


def silver_industries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _silver(spark, tables_dir, "silver_industries")


def silver_job_industries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _silver(spark, tables_dir, "silver_job_industries")


def silver_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _silver(spark, tables_dir, "silver_salaries")


def silver_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _silver(spark, tables_dir, "silver_skills")


def silver_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _silver(spark, tables_dir, "silver_postings")


# gold
def dim_job_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gold(spark, tables_dir, "dim_job_skills")


def dim_job_industries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gold(spark, tables_dir, "dim_job_industries")


def dim_company_industries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gold(spark, tables_dir, "dim_company_industries")


def dim_job_benefits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gold_written(spark, tables_dir, "dim_job_benefits")


def dim_job_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gold_written(spark, tables_dir, "dim_job_salaries")


def dim_company_specialities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gold_written(spark, tables_dir, "dim_company_specialities")


def dim_employee_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gold_written(spark, tables_dir, "dim_employee_counts")


def fact_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gold_written(spark, tables_dir, "fact_companies")


def fact_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gold_written(spark, tables_dir, "fact_postings")


# marts
def _postings(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The given columns of the cleaned postings, one row per posting row; nothing else is shuffled."""
    return silver_ops.silver("silver_postings", _raw(spark, tables_dir)["postings"], columns)


def _gold_source(spark: SparkSession, tables_dir: str, *columns: str):
    """Gold tables computed on demand from the raw tables, one lazy plan each.

    With `columns`, the gold postings have only these.
    """
    raw = _raw(spark, tables_dir)

    def gold(name: str) -> DataFrame:
        if name == "fact_postings" and columns:
            return _postings(spark, tables_dir, *columns)
        return model.gold_from_raw(lambda t: raw[t], name)

    return gold


def _mart_stored(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Build one mart from the raw tables, store it whole and read it back in order."""
    lake = _lake(spark, name)
    df = m.build_mart(name, _gold_source(spark, tables_dir, *m.MART_POSTINGS_COLUMNS.get(name, ())))
    lake.write("mart", name, df)
    return m.sorted_mart(name, lake.read("mart", name, df.schema))


def top_companies_hiring(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _mart_stored(spark, tables_dir, "top_companies_hiring")


def salary_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _mart_stored(spark, tables_dir, "salary_by_title")


def salary_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _mart_stored(spark, tables_dir, "salary_by_location")


def salary_by_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _mart_stored(spark, tables_dir, "salary_by_skill")


def skills_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _mart_stored(spark, tables_dir, "skills_demand")


def industry_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _mart_stored(spark, tables_dir, "industry_salary")


def hiring_trend_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _mart_stored(spark, tables_dir, "hiring_trend_by_location")


def salary_by_experience_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary statistics per experience level over postings joined to their salary rows."""
    gold = _gold_source(spark, tables_dir, "job_id", "formatted_experience_level")
    return m.salary_by_experience_level(gold("fact_postings"), gold("dim_job_salaries"))


def postings_by_company_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting rows and distinct jobs per company size band; the first row of a company counts."""
    ordered = _raw(spark, tables_dir).ordered("companies")
    companies = ingest.first_per_key(ordered, ("company_id",), ["company_id", "company_size"])
    return m.postings_by_company_size(_postings(spark, tables_dir, "company_id", "job_id"), companies)


def benefit_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per benefit type, the posted jobs offering it and their share of all posted jobs."""
    gold = _gold_source(spark, tables_dir)
    return m.benefit_coverage(_posted_jobs(spark, tables_dir), gold("dim_job_benefits"))


def skills_demand_top20(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty skill names with the most job-skill rows."""
    gold = _gold_source(spark, tables_dir)
    return m.skills_demand_top(gold("dim_job_skills"), 20)


def industry_salary_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten industries first by mean median pay, industries without a median first."""
    gold = _gold_source(spark, tables_dir, "job_id")
    return m.industry_salary_top(gold("fact_postings"), gold("dim_job_industries"), gold("dim_job_salaries"), 10)


def hiring_by_location_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten locations with the most distinct posted jobs."""
    gold = _gold_source(spark, tables_dir, "job_id", "location")
    return m.hiring_by_location_top(gold("fact_postings"), gold("dim_job_salaries"), 10)


# bronze and the weekly calendar
def bronze_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the nine unpartitioned tables into bronze; report rows and columns per table."""
    raw, lake = _raw(spark, tables_dir), _lake(spark, "bronze_snapshot")
    written = layers.write_bronze(raw, lake, SNAPSHOT_TABLES)
    rows = [(w.table_name, w.rows, ",".join(RAW_TABLES[w.table_name].names)) for w in written]
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, columns string")


def _weekly_extract(spark: SparkSession, tables_dir: str, table: str, week: str | dt.date) -> DataFrame:
    raw, lake = _raw(spark, tables_dir), _lake(spark, f"bronze_{table}_week")
    monday = parse_monday(week)
    lake.write_weeks(f"bronze_{table}", b.extract_week(raw[table], table, monday), [monday])
    return lake.read_weeks(f"bronze_{table}", RAW_TABLES[table].schema, monday)


def bronze_postings_week(spark: SparkSession, tables_dir: str, week: str | dt.date = DEFAULT_WEEK) -> DataFrame:
    """One week of postings by original listing time, stored as that week's bronze partition."""
    return _weekly_extract(spark, tables_dir, "postings", week)


def bronze_employee_counts_week(
    spark: SparkSession, tables_dir: str, week: str | dt.date = DEFAULT_WEEK
) -> DataFrame:
    """One week of employee count snapshots by recording time (seconds), stored in bronze."""
    return _weekly_extract(spark, tables_dir, "employee_counts", week)


def bronze_postings_full(spark: SparkSession, tables_dir: str, week: str | dt.date | None = None) -> DataFrame:
    """With no week, the whole postings table copied into bronze, replacing the earlier copy.

    Given a week (a malformed one is an error), only that week is extracted and
    stored as its bronze partition, as bronze_postings_week does.
    """
    if week is not None:
        return _weekly_extract(spark, tables_dir, "postings", week)
    raw, lake = _raw(spark, tables_dir), _lake(spark, "bronze_postings_full")
    lake.write("bronze", "postings", raw["postings"])
    return lake.read("bronze", "postings", RAW_TABLES["postings"].schema)


def bronze_postings_day(spark: SparkSession, tables_dir: str, day: str | dt.date = DEFAULT_WEEK) -> DataFrame:
    """One UTC day of postings by original listing time."""
    return b.extract_day(_raw(spark, tables_dir)["postings"], "postings", day)


def week_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every posting with its Monday-start week and partition name."""
    return b.assign_weeks(_raw(spark, tables_dir)["postings"])


def lake_read_week(spark: SparkSession, tables_dir: str, week: str | dt.date | None = None) -> DataFrame:
    """Store every calendar week of bronze postings, then read one week (or all) back."""
    raw, lake = _raw(spark, tables_dir), _lake(spark, "lake_read_week")
    weeks = mondays(CALENDAR_FIRST_WEEK, CALENDAR_LAST_WEEK)
    extracted = b.extract_weeks(raw["postings"], "postings", weeks[0], weeks[-1])
    lake.write_weeks(layers.WEEKLY_DATASETS["postings"][0], extracted, weeks)
    return lake.read_weeks(layers.WEEKLY_DATASETS["postings"][0], RAW_TABLES["postings"].schema, week)


def weekly_postings_refresh(
    spark: SparkSession, tables_dir: str, week: str | dt.date = DEFAULT_WEEK, lake: str | None = None
) -> DataFrame:
    """Refresh one week of postings through bronze, silver and gold, log the writes, return the gold week."""
    target = _lake(spark, "weekly_postings_refresh", lake)
    lake_runs.refresh_week(_raw(spark, tables_dir), target, "postings", week)
    return target.read_weeks(layers.WEEKLY_DATASETS["postings"][2], layers.GOLD_POSTINGS_SCHEMA, week)


def weekly_employee_counts_refresh(
    spark: SparkSession, tables_dir: str, week: str | dt.date = DEFAULT_WEEK, lake: str | None = None
) -> DataFrame:
    """Refresh one week of employee counts through bronze, silver and gold, log the writes, return the gold week."""
    target = _lake(spark, "weekly_employee_counts_refresh", lake)
    lake_runs.refresh_week(_raw(spark, tables_dir), target, "employee_counts", week)
    return target.read_weeks(layers.WEEKLY_DATASETS["employee_counts"][2], RAW_TABLES["employee_counts"].schema, week)


def week_backfill(
    spark: SparkSession,
    tables_dir: str,
    first: str | dt.date = CALENDAR_FIRST_WEEK,
    last: str | dt.date = CALENDAR_LAST_WEEK,
    lake: str | None = None,
) -> DataFrame:
    """Refresh a range of weeks in the six weekly datasets; rows per dataset and week."""
    return layers.week_backfill(_raw(spark, tables_dir), _lake(spark, "week_backfill", lake), first, last)


def lake_scheduled_run(
    spark: SparkSession,
    tables_dir: str,
    lake: str | None = None,
    first: str | dt.date | None = None,
    last: str | dt.date | None = None,
) -> DataFrame:
    """Bring a lasting lake up to date for the weeks first..last; return its write log.

    Without weeks, a first run fills the calendar up to its last week but one
    and a second run adds the last week.
    """
    raw, target = _raw(spark, tables_dir), _lake(spark, "lake", lake)
    if first or last:
        return lake_runs.scheduled_run(raw, target, first or last, last or first)
    lake_runs.scheduled_run(raw, target, CALENDAR_FIRST_WEEK, CALENDAR_LAST_WEEK - dt.timedelta(days=7))
    return lake_runs.scheduled_run(raw, target, CALENDAR_LAST_WEEK, CALENDAR_LAST_WEEK)


# whole-flow refreshes
def static_layers_refresh(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    return layers.refresh_static_layers(_raw(spark, tables_dir), _lake(spark, "static_layers_refresh", lake))


def full_refresh(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    return layers.full_refresh(_raw(spark, tables_dir), _lake(spark, "full_refresh", lake))


def marts_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.build_marts(_raw(spark, tables_dir), _lake(spark, "marts_build"))


def warehouse_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model gold from the raw tables, then publish it under serving names."""
    raw, lake = _raw(spark, tables_dir), _lake(spark, "warehouse_publish")
    layers.write_gold_from_raw(raw, lake, tuple(model.GOLD_INPUTS))
    return layers.publish_serving(lake, CALENDAR_FIRST_WEEK, CALENDAR_LAST_WEEK)


def write_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.write_silver_with_metrics(_raw(spark, tables_dir), _lake(spark, "write_metrics"))


def dedup_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before and after exact-repeat removal for each silver dataset."""
    raw = _raw(spark, tables_dir)
    return analysis.dedup_audit(analysis.cleaned_inputs(lambda t: raw[t], silver_ops.CLEANERS))


# raw ingest
def raw_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.load_raw(_raw(spark, tables_dir), _lake(spark, "raw_load"))


def load_coerce_patch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repair file's text fields converted to the postings types."""
    return ingest.coerce_postings_patch(_raw(spark, tables_dir).raw("postings_patch"))


def load_first_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benefits keyed on job_id alone: the first row per job in table order."""
    spec = RAW_TABLES["benefits"]
    return ingest.first_per_key(_raw(spark, tables_dir).ordered("benefits"), ("job_id",), spec.names)


def _patch_first_per_job(raw: RawTables) -> DataFrame:
    ordered = raw.spark.read.parquet(f"{raw.folder}/postings_patch.parquet").select(
        "*",
        F.col("_metadata.file_path").alias(ingest.ORDER_COLUMNS[0]),
        F.col("_metadata.row_index").alias(ingest.ORDER_COLUMNS[1]),
    )
    coerced = ingest.coerce_postings_patch(ordered, keep_order=True)
    return ingest.first_per_key(coerced, ("job_id",), RAW_TABLES["postings"].names)


def loaded_postings(spark: SparkSession, tables_dir: str, lake: Lake) -> DataFrame:
    """Load postings into a lake, the first row per job_id, and return them."""
    spec = RAW_TABLES["postings"]
    lake.write("loaded", "postings", ingest.load_table(_raw(spark, tables_dir).ordered("postings"), spec))
    return lake.read("loaded", "postings", spec.schema)


def repair_loaded_postings(spark: SparkSession, tables_dir: str, lake: Lake) -> DataFrame:
    """Apply the repair file to the postings loaded into a lake, and return them."""
    schema = RAW_TABLES["postings"].schema
    patch = _patch_first_per_job(_raw(spark, tables_dir))
    lake.replace("loaded", "postings", ingest.repair_postings(lake.read("loaded", "postings", schema), patch))
    return lake.read("loaded", "postings", schema)


def postings_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load postings (first row per job_id), apply the repair file in place, return the table."""
    lake = _lake(spark, "postings_repair")
    loaded_postings(spark, tables_dir, lake)
    return repair_loaded_postings(spark, tables_dir, lake)


def fk_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return ingest.fk_orphans({t: raw[t] for t in RAW_TABLES})


# table maintenance
def table_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the converted repair rows into a stored copy of postings by job_id."""
    raw, lake = _raw(spark, tables_dir), _lake(spark, "table_upsert")
    lake.write("loaded", "postings", raw["postings"])
    batch = ingest.coerce_postings_patch(raw.raw("postings_patch"))
    upsert_table(batch, lake.path("loaded", "postings"), ["job_id"])
    return lake.read("loaded", "postings", RAW_TABLES["postings"].schema)


def schema_widen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analytic-store type of every postings column, as the table is stored."""
    return schema_mapping(spark, _raw(spark, tables_dir).raw("postings").schema)


# Target of the schema-conforming job: two required ids, a title, views as a
# float and a region column postings do not have.
CONFORM_TARGET = StructType(
    [
        StructField("job_id", LongType(), False),
        StructField("company_id", LongType(), False),
        StructField("title", StringType(), True),
        StructField("views", DoubleType(), True),
        StructField("region", StringType(), True),
    ]
)


def schema_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(_raw(spark, tables_dir)["postings"], CONFORM_TARGET)


# analyses
def weekly_hiring_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.weekly_hiring_volume(_postings(spark, tables_dir, "original_listed_time", "job_id", "company_id"))


def remote_share_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly postings and the share that allow remote work, over the cleaned postings."""
    return analysis.remote_share_by_week(_postings(spark, tables_dir, "original_listed_time", "remote_allowed"))


def company_latest_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.company_latest_headcount(_silver(spark, tables_dir, "silver_employee_counts"))


def _posted_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold postings with their exact repeats, for analyses that count distinct jobs: nothing is shuffled to drop repeats."""
    return silver_ops.clean_postings(_raw(spark, tables_dir)["postings"])


def hiring_by_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs per company and week beside the company's headcount known at that time."""
    counts = silver_ops.clean_employee_counts(_raw(spark, tables_dir)["employee_counts"])
    return hiring.hiring_by_headcount(_posted_jobs(spark, tables_dir), counts)


def open_jobs_by_week(
    spark: SparkSession,
    tables_dir: str,
    first: str | dt.date = CALENDAR_FIRST_WEEK,
    last: str | dt.date = CALENDAR_LAST_WEEK,
) -> DataFrame:
    """Jobs open and jobs newly listed in each week."""
    return hiring.open_jobs_by_week(_posted_jobs(spark, tables_dir), parse_monday(first), parse_monday(last))


def company_profile(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Store one serving row per company and return the stored table."""
    target = _lake(spark, "company_profile", lake)
    first = ingest.first_per_key(
        _raw(spark, tables_dir).ordered("companies"), ("company_id",), ["company_id", "name", "company_size"]
    )
    dimensions = [
        _gold(spark, tables_dir, name) for name in ("dim_company_industries", "dim_company_specialities", "dim_employee_counts")
    ]
    target.replace("serving", "company_profile", companies.company_profile(first, *dimensions, _posted_jobs(spark, tables_dir)))
    return target.read("serving", "company_profile")


def company_id_repair(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Store the gold postings with repaired company ids; return the ids that were missing or unknown."""
    target, known = _lake(spark, "company_id_repair", lake), _raw(spark, tables_dir)["companies"]
    target.replace("gold", "fact_postings", companies.repaired_postings(_gold(spark, tables_dir, "fact_postings"), known))
    return companies.company_id_report(_posted_jobs(spark, tables_dir), known)


def demand_shifts(spark: SparkSession, tables_dir: str, last: str | dt.date = CALENDAR_LAST_WEEK) -> DataFrame:
    """What gains or loses ground in hiring, in the 13 weeks up to `last` against a year before."""
    dimensions = [_gold(spark, tables_dir, name) for name in ("dim_job_skills", "dim_job_industries")]
    return demand.demand_shifts(_posted_jobs(spark, tables_dir), *dimensions, last)


def location_hiring_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs expected per location in the four weeks after the last one with postings."""
    return forecast.location_hiring_forecast(_posted_jobs(spark, tables_dir))


def title_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every posted title with its occupation, and the demand and pay of that occupation."""
    return titles.title_families(_posted_jobs(spark, tables_dir), _gold(spark, tables_dir, "dim_job_salaries"))


def pay_model_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly pay of every recorded job beside an estimate that has not seen the job."""
    return pay_model.pay_model_backtest(_raw(spark, tables_dir).raw("pay_records"))


def approx_jobs_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_jobs_by_location(_postings(spark, tables_dir, "job_id", "location"))


def approx_median_salary_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    gold = _gold_source(spark, tables_dir, "job_id", "title")
    return sketches.approx_median_salary_by_title(gold("fact_postings"), gold("dim_job_salaries"))


def approx_top_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_top_skills(_gold(spark, tables_dir, "dim_job_skills"))


def company_name_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return components.company_name_components(raw["companies"], raw["postings"])


def salary_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated yearly pay for postings without pay, learned from those with pay."""
    return estimate.salary_estimate(
        _postings(spark, tables_dir, "job_id", "title", "location", "normalized_salary", *POSTINGS_PAY_COLUMNS),
        _silver(spark, tables_dir, "silver_salaries"),
        _gold(spark, tables_dir, "dim_job_skills"),
    )


# DuckDB reference SQL over the raw tables.
SCHEMA_CONFORM_SQL = """
SELECT job_id, COALESCE(company_id, 0) AS company_id, title, CAST(views AS DOUBLE) AS views,
  CAST(NULL AS VARCHAR) AS region
FROM postings
"""

TABLE_UPSERT_SQL = f"""
WITH batch AS ({ingest.LOAD_COERCE_PATCH_SQL})
SELECT p.* FROM postings p
WHERE p.job_id IS NULL OR NOT EXISTS (SELECT 1 FROM batch b WHERE b.job_id = p.job_id)
UNION ALL
SELECT * FROM batch
"""

SCHEMA_WIDEN_SQL = """
SELECT column_name,
  CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'TINYINT' THEN 'tinyint'
    WHEN 'SMALLINT' THEN 'smallint' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
    ELSE lower(replace(data_type, ' ', '')) END AS source_type,
  CASE WHEN data_type IN ('BIGINT', 'INTEGER', 'TINYINT', 'SMALLINT') THEN 'Int64'
    WHEN data_type LIKE 'DECIMAL%' OR data_type IN ('DOUBLE', 'FLOAT') THEN 'Float64'
    WHEN data_type = 'BOOLEAN' THEN 'UInt8' ELSE 'String' END AS target_type,
  CAST(ordinal_position AS INTEGER) AS position
FROM information_schema.columns WHERE table_name = 'postings'
"""
