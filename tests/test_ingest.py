"""Keyed load, lenient conversion and the repair, against brute-force pandas versions."""

from __future__ import annotations

import unicodedata

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hirelake.operators import ingest
from hirelake.plans import jobs
from hirelake.schemas import RAW_TABLES
from hirelake.sources.tables import RawTables


def _fold(v):
    """Case- and accent-insensitive form of a key value, as the keyed load compares it."""
    if not isinstance(v, str):
        return v
    decomposed = unicodedata.normalize("NFKD", v.casefold())
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


def _first_per_key(path: str, key: tuple[str, ...]) -> pd.DataFrame:
    df = pq.read_table(path).to_pandas()
    df = df.dropna(subset=list(key))
    folded = df[list(key)].map(_fold)
    return df[~folded.duplicated(keep="first")]


def _value(v):
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return "<NA>"
    if isinstance(v, str):
        return v
    return repr(float(v))


def _as_set(rows):
    return sorted((tuple(_value(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(RAW_TABLES))
def test_keyed_load_keeps_first_row_per_key(spark, odd, name):
    spec = RAW_TABLES[name]
    expected = _first_per_key(f"{odd}/{name}.parquet", spec.key)
    got = ingest.load_table(RawTables(spark, odd).ordered(name), spec).toPandas()
    assert len(got) == len(expected)
    assert _as_set(got[spec.names].itertuples(index=False)) == _as_set(expected[spec.names].itertuples(index=False))


def test_first_benefit_per_job(spark, odd):
    expected = pq.read_table(f"{odd}/benefits.parquet").to_pandas().drop_duplicates("job_id", keep="first")
    got = jobs.load_first_per_key(spark, odd).toPandas()
    assert _as_set(got.itertuples(index=False)) == _as_set(expected.itertuples(index=False))


def test_first_row_follows_table_order(spark, tmp_path):
    # Made-up benefits: job 1 lists Dental before Vision; job 2 repeats with a NULL flag first.
    rows = [(1, 0, "Dental"), (1, 1, "Vision"), (2, None, "401K"), (2, 1, "Pension"), (None, 0, "Orphan")]
    spark.createDataFrame(rows, RAW_TABLES["benefits"].schema).coalesce(1).write.parquet(f"{tmp_path}/benefits.parquet")
    got = jobs.load_first_per_key(spark, str(tmp_path)).orderBy("job_id").collect()
    assert [tuple(r) for r in got] == [(1, 0, "Dental"), (2, None, "401K")]


def test_string_keys_ignore_case_and_accents_but_not_spaces(spark, tmp_path):
    # Made-up skill codes differing in case, accent, trailing space and CR.
    rows = [("ÉNG", "first"), ("eng", "second"), ("ENG ", "third"), ("ENG\r", "fourth")]
    spark.createDataFrame(rows, RAW_TABLES["skills"].schema).coalesce(1).write.parquet(f"{tmp_path}/skills.parquet")
    got = ingest.load_table(RawTables(spark, str(tmp_path)).ordered("skills"), RAW_TABLES["skills"])
    assert sorted(r["skill_name"] for r in got.collect()) == ["first", "fourth", "third"]


def test_raw_load_report(spark, odd):
    report = {r["table_name"]: r for r in jobs.raw_load(spark, odd).collect()}
    assert set(report) == set(RAW_TABLES)
    for name, spec in RAW_TABLES.items():
        raw = pq.read_table(f"{odd}/{name}.parquet").num_rows
        expected = len(_first_per_key(f"{odd}/{name}.parquet", spec.key))
        assert (report[name]["rows_read"], report[name]["rows_loaded"]) == (raw, expected)
        assert report[name]["rows_skipped"] == raw - expected


def test_postings_repair_brute_force(spark, odd):
    base = _first_per_key(f"{odd}/postings.parquet", ("job_id",)).set_index("job_id")
    patch = jobs.load_coerce_patch(spark, odd).toPandas()
    patch = patch.drop_duplicates("job_id", keep="first").set_index("job_id")
    expected = base.copy()
    matched = patch.index.intersection(base.index)
    expected.loc[matched, :] = patch.loc[matched, base.columns].values
    got = jobs.postings_repair(spark, odd).toPandas().set_index("job_id")
    assert len(got) == len(base)
    for job_id in matched:
        assert got.loc[job_id, "title"] == patch.loc[job_id, "title"]
        assert got.loc[job_id, "company_id"] == patch.loc[job_id, "company_id"]
    untouched = base.index.difference(matched)
    assert (got.loc[untouched, "title"].fillna("<NA>") == base.loc[untouched, "title"].fillna("<NA>")).all()


def test_repair_replaces_every_column_and_never_inserts(spark):
    base = spark.createDataFrame([(1, "a"), (2, "b")], "job_id bigint, title string")
    patch = spark.createDataFrame([(2, None), (3, "c")], "job_id bigint, title string")
    cols = RAW_TABLES["postings"].names

    def widen(df):
        return df.select([F.col(c) if c in df.columns else F.lit(None).cast(RAW_TABLES["postings"].schema[c].dataType).alias(c) for c in cols])

    got = ingest.repair_postings(widen(base), widen(patch)).select("job_id", "title").orderBy("job_id").collect()
    assert [tuple(r) for r in got] == [(1, "a"), (2, None)]


def test_orphan_report_has_all_foreign_keys(spark, odd):
    got = jobs.fk_orphans(spark, odd).collect()
    assert len(got) == 10
    assert all(r["orphan_rows"] >= r["orphan_keys"] >= 0 for r in got)
