"""Approximate analyses within their stated error, connected components against a
brute-force union-find, and the pay model against a baseline on held-out jobs."""

from __future__ import annotations

import re

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from hirelake.operators import estimate, sketches
from hirelake.plans import jobs


def test_approx_jobs_within_five_percent(spark, sf001):
    exact = {r["location"]: r["total_jobs"] for r in jobs.hiring_trend_by_location(spark, sf001).collect()}
    got = jobs.approx_jobs_by_location(spark, sf001).collect()
    assert {r["location"] for r in got} == set(exact)
    for r in got:
        assert abs(r["estimated_jobs"] - exact[r["location"]]) <= 0.05 * exact[r["location"]]


def test_approx_median_rank_error(spark, sf001):
    gold = jobs._gold_source(spark, sf001)
    joined = gold("fact_postings").select("job_id", "title").join(gold("dim_job_salaries").select("job_id", "med_salary"), "job_id")
    values = joined.where(F.col("med_salary").isNotNull()).toPandas()
    groups = {t: sorted(float(v) for v in grp["med_salary"]) for t, grp in values.groupby("title", dropna=False)}
    got = jobs.approx_median_salary_by_title(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[r["title"]]
        n = len(vals)
        rank = sum(1 for v in vals if v <= r["median_salary"])
        assert r["pay_rows"] == n
        assert n / 2 - 0.01 * n - 1 <= rank <= n / 2 + 0.01 * n + 1


def test_approx_top_skills_bounds(spark, sf001):
    demand = {r["skill_name"]: r["demand_count"] for r in jobs.skills_demand(spark, sf001).collect()}
    total = sum(demand.values())
    got = {r["skill_name"]: r["estimated_count"] for r in jobs.approx_top_skills(spark, sf001).collect()}
    assert len(got) <= 20
    for name, count in demand.items():
        if count >= 0.05 * total:
            assert name in got
        if count < 0.03 * total:
            assert name not in got
    for name, est in got.items():
        assert abs(est - demand[name]) <= 0.01 * total


def test_top_skills_counts_unknown_codes(spark):
    # Made-up rows: unknown codes (NULL names) are the most frequent group.
    rows = [(i, "X", None) for i in range(50)] + [(i, "A", "Alpha") for i in range(30)] + [(1, "B", "Beta")]
    df = spark.createDataFrame(rows, "job_id bigint, skill_abr string, skill_name string")
    got = {r["skill_name"]: r["estimated_count"] for r in sketches.approx_top_skills(df).collect()}
    assert got == {None: 50, "Alpha": 30}


def _normalise(name):
    if name is None:
        return None
    s = re.sub(r"\s+", " ", name.lower()).strip()
    return s or None


def _union_find_components(folder):
    companies = pq.read_table(f"{folder}/companies.parquet", columns=["company_id", "name"]).to_pandas()
    postings = pq.read_table(f"{folder}/postings.parquet", columns=["company_id", "company_name"]).to_pandas()
    links = pd.concat(
        [companies.rename(columns={"name": "n"}), postings.rename(columns={"company_name": "n"})], ignore_index=True
    )
    links = links[links["company_id"].notna() & (links["company_id"] != 0)]
    parent = {int(i): int(i) for i in links["company_id"]}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for cid, n in zip(links["company_id"], links["n"].map(_normalise)):
        cid = int(cid)
        if n is None:
            continue
        if n in owner:
            a, b = find(owner[n]), find(cid)
            parent[max(a, b)] = min(a, b)
        else:
            owner[n] = cid
    roots = {i: find(i) for i in parent}
    members = {}
    for i, r in roots.items():
        members.setdefault(r, []).append(i)
    return {i: (min(members[r]), len(members[r])) for i, r in roots.items()}


def test_components_match_union_find(spark, sf001):
    expected = _union_find_components(sf001)
    got = {r["company_id"]: (r["component_id"], r["component_size"]) for r in jobs.company_name_components(spark, sf001).collect()}
    assert got == expected


def test_pay_model_learns_a_planted_signal(spark):
    # Made-up postings: pay depends on the title word and the location.
    rows = []
    for i in range(600):
        title = ["Engineer", "Clerk", "Director"][i % 3]
        location = ["Austin, TX", "Remote"][i % 2]
        pay = {"Engineer": 120000.0, "Clerk": 40000.0, "Director": 200000.0}[title] * (1.2 if location == "Remote" else 1.0)
        pay *= 1 + ((i * 37) % 11 - 5) / 100
        rows.append((i, f"Senior {title}", location, "USD", None, pay))
    df = spark.createDataFrame(rows, "job_id bigint, title string, location string, currency string, skills array<string>, yearly_pay double")
    features = df.select("job_id", "yearly_pay", estimate._tokens(F.col("title"), F.col("location"), F.col("skills")).alias("tokens"))
    train, held_out = features.where(F.col("job_id") % 5 != 0), features.where(F.col("job_id") % 5 == 0)
    scored = estimate.predict_pay(estimate.fit_pay_model(train), held_out)
    rel = scored.agg(F.avg(F.abs(F.col("estimated_yearly_pay") / F.col("yearly_pay") - 1))).first()[0]
    assert rel < 0.1


def test_pay_model_not_worse_than_mean_on_held_out_jobs(spark, sf001):
    silver_postings = jobs._silver(spark, sf001, "silver_postings")
    known = estimate.yearly_pay(silver_postings, jobs._silver(spark, sf001, "silver_salaries"))
    features = estimate.posting_features(silver_postings, jobs._gold(spark, sf001, "dim_job_skills"))
    labelled = features.join(known, "job_id")
    train = labelled.where(F.xxhash64("job_id") % 5 != 0)
    held_out = labelled.where(F.xxhash64("job_id") % 5 == 0)
    model = estimate.fit_pay_model(train)
    scored = estimate.predict_pay(model, held_out)
    mean_log = train.agg(F.avg(F.log("yearly_pay"))).first()[0]
    errors = scored.agg(
        F.avg(F.abs(F.log("yearly_pay") - F.col("prediction"))).alias("model"),
        F.avg(F.abs(F.log("yearly_pay") - F.lit(mean_log))).alias("baseline"),
    ).first()
    assert errors["model"] <= errors["baseline"] * 1.05


def test_estimates_cover_every_unpaid_posting(spark, sf001):
    got = jobs.salary_estimate(spark, sf001)
    rows = got.collect()
    assert rows and all(r["estimated_yearly_pay"] > 0 for r in rows)
    silver_postings = jobs._silver(spark, sf001, "silver_postings")
    known = estimate.yearly_pay(silver_postings, jobs._silver(spark, sf001, "silver_salaries"))
    unpaid = silver_postings.select("job_id").distinct().join(known, "job_id", "left_anti").count()
    assert got.select("job_id").distinct().count() == unpaid


def test_components_on_a_long_chain(spark):
    from hirelake.operators.components import propagate_min_labels

    # Made-up links: ids 1..64 chained pairwise through shared names, plus a separate pair.
    links = [(i, f"n{i}") for i in range(1, 65)] + [(i + 1, f"n{i}") for i in range(1, 64)] + [(100, "x"), (101, "x")]
    df = spark.createDataFrame(links, "company_id bigint, name_key string")
    got = {r["company_id"]: r["label"] for r in propagate_min_labels(df).collect()}
    assert all(got[i] == 1 for i in range(1, 65)) and got[100] == got[101] == 100


def test_postings_by_company_size_keeps_every_posting(spark):
    from hirelake.operators.marts import postings_by_company_size

    postings = [(1, 0), (1, 0), (2, 5), (3, None), (4, 99), (5, 6), (2, 0)]
    companies = spark.createDataFrame([(0, 0), (5, 7), (6, None)], "company_id bigint, company_size int")
    got = postings_by_company_size(spark.createDataFrame(postings, "job_id bigint, company_id bigint"), companies)
    assert {tuple(r) for r in got.collect()} == {(0, 3, 2), (7, 1, 1), (None, 3, 3)}


def test_narrow_postings_keep_every_distinct_row(spark):
    # Postings made up for the test; they differ only in columns that are not asked for.
    from hirelake.operators.silver import silver
    from hirelake.schemas import RAW_TABLES

    schema = RAW_TABLES["postings"].schema
    texts = [(None, ""), ("", None), ("", ""), (None, None), ("ab", "c"), ("a", "bc"), ("a", "bc"), ("1:a", "-"), ("1", ":a-")]
    rows = [{"job_id": 1, "company_name": "x", "title": "t", "description": a, "skills_desc": b} for a, b in texts]
    postings = spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)
    whole, narrow = silver("silver_postings", postings), silver("silver_postings", postings, ("job_id", "title"))
    assert narrow.columns == ["job_id", "title"]
    assert narrow.count() == whole.count() == len(texts) - 1
