"""Exact copies and their lasting index.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from hirelake.llm.exact_dedup import DigestIndex, document_copies, text_digest

SCHEMA = "doc_id long, text string, digest string, keep int"


def _expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return {
        (doc_id, max((i for i in groups[text or ""] if i is not None), default=None), len(groups[text or ""]),
         hashlib.sha256((text or "").encode()).hexdigest())
        for doc_id, text in rows
    }


def _run(spark, folder, rows):
    spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    return document_copies(spark, folder).collect()


def test_the_greatest_id_of_equal_texts_stays(spark, scratch):
    texts = ["a", "a ", "A", "", None, "é\n", "long " * 50_000]
    rows = [(i, texts[i * i % len(texts)]) for i in range(60)] + [(7, "a"), (7, "a"), (None, "a"), (None, "only here")]
    got = _run(spark, scratch, rows)
    assert len(got) == len(rows)
    assert {(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got} == _expected(rows)
    kept = [r for r in got if r.kept]
    assert len(kept) == len({r.text_sha256 for r in got}) and all(r.doc_id == r.keep_id for r in kept)


def test_no_documents(spark, scratch):
    assert _run(spark, scratch, []) == []


def test_index_lasts_and_takes_each_text_once(spark, scratch):
    def delivery(*rows):
        return spark.createDataFrame(rows, "keep long, text string").select("keep", text_digest("text").alias("digest"))

    index = DigestIndex(spark, scratch, buckets=3)
    index.add(delivery((1, "a"), (2, "a"), (3, "b")))
    index.close()
    again = DigestIndex(spark, scratch, buckets=8)
    assert again.buckets == 3
    for _ in range(2):
        again.add(delivery((9, "b"), (8, "c"), (7, None), (6, "")))
    assert sorted(r.keep for r in again.read().collect()) == [2, 3, 7, 8]
    new = again.new(delivery((1, "a"), (5, "d")))
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan and "Python" not in plan
    assert [r.keep for r in new.select("keep").collect()] == [5]
    again.close()


def test_copies_match_a_plain_grouping(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    got = {(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in document_copies(spark, sf001).collect()}
    assert got == _expected([tuple(r) for r in docs.collect()])
