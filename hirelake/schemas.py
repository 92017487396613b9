"""Declared schemas, keys and foreign keys of the eleven raw job-market tables.

The source declares these types and keys; nothing is inferred from data.
Text lengths are the declared column widths, applied when lenient text
loading cuts over-long values.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MONEY = DecimalType(15, 2)
# The imputed midpoint (max + min) / 2 needs one more digit of scale.
IMPUTED_MONEY = DecimalType(16, 3)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: DataType
    length: int | None = None  # declared text width, None when unbounded


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    time_column: str | None = None
    time_unit_ms: int | None = None  # 1 for milliseconds, 1000 for seconds
    weekly: bool = False
    notes: str = field(default="", compare=False)

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


def _c(name: str, dtype: DataType, length: int | None = None) -> Column:
    return Column(name, dtype, length)


S = StringType()
BIG = LongType()
INT = IntegerType()
TINY = ByteType()

COMPANIES = TableSpec(
    "companies",
    (
        _c("company_id", BIG),
        _c("name", S, 255),
        _c("description", S),
        _c("company_size", INT),
        _c("state", S, 100),
        _c("country", S, 100),
        _c("city", S, 150),
        _c("zip_code", S, 20),
        _c("address", S, 255),
        _c("url", S, 500),
    ),
    key=("company_id",),
)

COMPANY_INDUSTRIES = TableSpec(
    "company_industries",
    (_c("company_id", BIG), _c("industry", S, 255)),
    key=("company_id", "industry"),
)

COMPANY_SPECIALITIES = TableSpec(
    "company_specialities",
    (_c("company_id", BIG), _c("speciality", S, 255)),
    key=("company_id", "speciality"),
)

EMPLOYEE_COUNTS = TableSpec(
    "employee_counts",
    (
        _c("company_id", BIG),
        _c("employee_count", INT),
        _c("follower_count", BIG),
        _c("time_recorded", BIG),
    ),
    key=("company_id", "time_recorded"),
    time_column="time_recorded",
    time_unit_ms=1000,
    weekly=True,
)

POSTINGS = TableSpec(
    "postings",
    (
        _c("job_id", BIG),
        _c("company_name", S, 255),
        _c("title", S, 255),
        _c("description", S),
        _c("max_salary", MONEY),
        _c("pay_period", S, 10),
        _c("location", S, 255),
        _c("company_id", BIG),
        _c("views", BIG),
        _c("med_salary", MONEY),
        _c("min_salary", MONEY),
        _c("formatted_work_type", S, 50),
        _c("applies", INT),
        _c("original_listed_time", BIG),
        _c("remote_allowed", TINY),
        _c("job_posting_url", S),
        _c("application_url", S),
        _c("application_type", S, 100),
        _c("expiry", BIG),
        _c("closed_time", BIG),
        _c("formatted_experience_level", S, 50),
        _c("skills_desc", S),
        _c("listed_time", BIG),
        _c("posting_domain", S),
        _c("sponsored", TINY),
        _c("work_type", S, 50),
        _c("currency", S, 10),
        _c("compensation_type", S, 50),
        _c("normalized_salary", MONEY),
        _c("zip_code", S, 20),
        _c("fips", S, 20),
    ),
    key=("job_id",),
    time_column="original_listed_time",
    time_unit_ms=1,
    weekly=True,
)

BENEFITS = TableSpec(
    "benefits",
    (_c("job_id", BIG), _c("inferred", TINY), _c("benefit_type", S, 255)),
    # The source keys benefits on job_id alone, so a job keeps one benefit.
    key=("job_id",),
)

INDUSTRIES = TableSpec(
    "industries",
    (_c("industry_id", BIG), _c("industry_name", S)),
    key=("industry_id",),
)

JOB_INDUSTRIES = TableSpec(
    "job_industries",
    (_c("job_id", BIG), _c("industry_id", BIG)),
    key=("job_id", "industry_id"),
)

SKILLS = TableSpec(
    "skills",
    (_c("skill_abr", S, 50), _c("skill_name", S)),
    key=("skill_abr",),
)

JOB_SKILLS = TableSpec(
    "job_skills",
    (_c("job_id", BIG), _c("skill_abr", S, 50)),
    key=("job_id", "skill_abr"),
)

SALARIES = TableSpec(
    "salaries",
    (
        _c("salary_id", BIG),
        _c("job_id", BIG),
        _c("max_salary", MONEY),
        _c("med_salary", MONEY),
        _c("min_salary", MONEY),
        _c("pay_period", S, 10),
        _c("currency", S, 10),
        _c("compensation_type", S, 50),
    ),
    key=("salary_id", "job_id"),
)

RAW_TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in (
        COMPANIES,
        COMPANY_INDUSTRIES,
        COMPANY_SPECIALITIES,
        EMPLOYEE_COUNTS,
        POSTINGS,
        BENEFITS,
        INDUSTRIES,
        JOB_INDUSTRIES,
        SKILLS,
        JOB_SKILLS,
        SALARIES,
    )
}

# The nine tables copied whole into bronze; postings and employee counts are weekly.
SNAPSHOT_TABLES = (
    "companies",
    "company_industries",
    "company_specialities",
    "benefits",
    "industries",
    "job_industries",
    "job_skills",
    "salaries",
    "skills",
)

WEEKLY_TABLES = ("postings", "employee_counts")


@dataclass(frozen=True)
class ForeignKey:
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


# The ten foreign keys the source declares but does not enforce on load.
FOREIGN_KEYS = (
    ForeignKey("company_industries", "company_id", "companies", "company_id"),
    ForeignKey("company_specialities", "company_id", "companies", "company_id"),
    ForeignKey("employee_counts", "company_id", "companies", "company_id"),
    ForeignKey("postings", "company_id", "companies", "company_id"),
    ForeignKey("benefits", "job_id", "postings", "job_id"),
    ForeignKey("job_industries", "job_id", "postings", "job_id"),
    ForeignKey("job_industries", "industry_id", "industries", "industry_id"),
    ForeignKey("job_skills", "job_id", "postings", "job_id"),
    ForeignKey("job_skills", "skill_abr", "skills", "skill_abr"),
    ForeignKey("salaries", "job_id", "postings", "job_id"),
)

# Pay columns that the gold postings fact table leaves out.
POSTINGS_PAY_COLUMNS = (
    "max_salary",
    "med_salary",
    "min_salary",
    "pay_period",
    "currency",
    "compensation_type",
)


def all_string_schema(spec: TableSpec) -> StructType:
    """The spec's column names with every field typed as text, for raw files."""
    return StructType([StructField(c.name, StringType(), True) for c in spec.columns])
