"""Pay estimated for unseen jobs, and titles grouped into occupations."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal
from itertools import combinations

from pyspark.sql import functions as F

from hirelake.operators.pay_model import pay_model_backtest
from hirelake.operators.titles import title_families, title_family
from hirelake.plans import jobs

PAY_SCHEMA = (
    "job_id long, title string, location string, formatted_experience_level string, "
    "skill_abrs array<string>, listed_time long, yearly_pay decimal(15,2)"
)

# Titles made up for the test, grouped by hand.
FAMILIES = {
    "software engineer": ["Software Engineer", "Sr. Software Engineer - Remote", "software engineer II", "Lead Software Engineer (Contract)", "SOFTWARE  ENGINEERS"],
    "software developer": ["Software Developer", "Jr Software Dev", "Software Developer – Hybrid", "Software Programmer III"],
    "registered nurse": ["Registered Nurse", "RN - Night Shift", "Registered Nurses (Part-Time)", "Staff Registered Nurse"],
    "marketing manager": ["Marketing Manager", "Manager, Marketing", "Mktg Mgr / Bilingual", "Senior Marketing Manager, Temporary"],
    "sales associate": ["Sales Associate", "Sales Associate - Part Time", "sales associate i", "Sales Associate | Weekends"],
    "sales representative": ["Sales Rep", "Senior Sales Representative", "Sales Representative, Full-Time"],
    "assistant": ["Assistant", "assistant - remote"],
    "data scientist": ["Data Scientist", "Principal Data Scientist", "Data Scientist (Remote, Contract)", "Chief Data Scientist II"],
    "human resources manager": ["HR Manager", "Human Resources Manager", "Human Resources Mgr. - On-site"],
    "c++ developer": ["C++ Developer", "Senior C++ Developer"],
    "c# developer": ["C# Developer - Remote"],
    "warehouse clerk": ["Warehouse Clerk", "Warehouse Clerk (2nd Shift)", "Associate Warehouse Clerk"],
}


def test_families_agree_with_hand_labels(spark):
    labelled = [(title, family) for family, titles in FAMILIES.items() for title in titles]
    rows = spark.createDataFrame(labelled, "title string, label string").withColumn("family", title_family(F.col("title"))).collect()
    pairs = Counter((a.label == b.label, a.family == b.family) for a, b in combinations(rows, 2))
    recall = pairs[True, True] / (pairs[True, True] + pairs[True, False])
    precision = pairs[True, True] / (pairs[True, True] + pairs[False, True])
    assert min(precision, recall) > 0.95, [tuple(r) for r in rows if r.family != r.label]


def test_odd_titles_have_a_family_or_none(spark):
    odd = [None, "", " - ", "Senior", "II", "Remote", "Senior Lead", "日本語 教師", "x" * 100_000]
    rows = spark.createDataFrame([(t,) for t in odd], "title string").select(title_family(F.col("title"))).collect()
    assert [r[0] for r in rows] == [None, None, None, "senior", "ii", None, "lead", "日本語 教師", "x" * 100_000]


def test_title_families_count_distinct_jobs(spark):
    posted = [(1, "Data Analyst"), (1, "Data Analyst"), (2, "Sr Data Analyst"), (2, "Data Analyst"), (3, "Nurse"), (4, None)]
    pay = [(1, Decimal(100)), (2, Decimal(200)), (2, Decimal(400)), (9, Decimal(5))]
    got = title_families(
        spark.createDataFrame(posted, "job_id long, title string"),
        spark.createDataFrame(pay, "job_id long, med_salary decimal(16,3)"),
    )
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [
            ("Data Analyst", "data analyst", 2, 3, 2, 700 / 3),
            ("Sr Data Analyst", "data analyst", 1, 3, 2, 700 / 3),
            ("Nurse", "nurse", 1, 1, 1, None),
            (None, None, 1, 1, 1, None),
        ],
        key=str,
    )


def test_unseen_jobs_are_estimated_within_a_fifth(spark, sf001):
    rows = jobs.pay_model_backtest(spark, sf001)
    error = F.abs(F.col("estimated_pay") - F.col("yearly_pay")) / F.col("yearly_pay")
    n, median, least = rows.agg(F.count("*"), F.median(error), F.min("estimated_pay")).first()
    assert n == spark.read.parquet(f"{sf001}/pay_records.parquet").where("yearly_pay > 0").count()
    assert median < 0.1 and least > 0


def test_a_job_never_teaches_its_own_estimate(spark):
    # Pay made up for the test: by title, with one job changed in both of its rows.
    def records(changed: int):
        base = [(i, ("Clerk", "Nurse", None)[i % 3], None, None, ["A\r", None] if i % 2 else None, 0, Decimal(30_000 + 9000 * (i % 3) + i * 571 % 4000)) for i in range(60)]
        return spark.createDataFrame([(*r[:6], Decimal(changed)) if r[0] == 7 else r for r in [*base, base[7]]], PAY_SCHEMA).coalesce(1)

    low, high = ([r.estimated_pay for r in pay_model_backtest(records(pay)).where("job_id = 7").collect()] for pay in (10, 9_000_000))
    assert len(low) == 2 and all(abs(a / b - 1) < 1e-6 for a, b in zip(low, high))


def test_a_single_job_and_none(spark):
    one = spark.createDataFrame([(1, None, None, None, None, None, Decimal(5))], PAY_SCHEMA)
    assert [r.estimated_pay > 0 for r in pay_model_backtest(one).collect()] == [True]
    assert pay_model_backtest(one.limit(0)).collect() == []
