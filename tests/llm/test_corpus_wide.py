"""Operators that compare documents with each other.  All texts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from hirelake.llm.near_duplicates import _hub_pairs, near_duplicate_groups, rarest
from hirelake.llm.packing import pack
from hirelake.llm.prefilter import possible_matches
from hirelake.llm.revisits import resolve_revisits

DOCS = "doc_id long, text string, bucket string, node string"


def _overlap(one: str | None, other: str | None) -> float:
    bags = []
    for words in ((one or "").split(), (other or "").split()):
        size = max(min(5, len(words)), 1)
        bags.append(Counter(tuple(words[i : i + size]) for i in range(len(words) - size + 1)))
    return (bags[0] & bags[1]).total() / max((bags[0] | bags[1]).total(), 1)


def test_groups_match_brute_force(spark):
    draw = random.Random(8)
    texts = [None, "", " ", "one two", "one two", "w " * 5000]
    for _ in range(6):
        base = [f"w{draw.randint(0, 500)}" for _ in range(120)]
        for _ in range(6):
            copy = list(base)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = f"x{draw.randint(0, 99)}"
            texts.append(" ".join(copy))
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (texts[i] or "") == (texts[j] or "") or _overlap(texts[i], texts[j]) >= 0.8:
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    rows = spark.createDataFrame([(i, t, "b", None) for i, t in enumerate(texts)], DOCS)
    assert {r.doc_id: r.group_id for r in near_duplicate_groups(rows).collect()} == dict(enumerate(group))


def test_a_bucket_is_compared_with_its_hub_only(spark):
    rows = [(1, f"n{i:03}".encode(), 300) for i in range(300)] + [(2, b"n007", 2), (2, b"other", 2)]
    pairs = _hub_pairs(spark.createDataFrame(rows, "bucket long, node binary, n long")).collect()
    assert len(pairs) == 300 and all(b"n007" in (bytes(r.a), bytes(r.b)) for r in pairs)


def test_similar_bags_share_one_of_their_rarest_shingles():
    draw = np.random.default_rng(4)
    for _ in range(500):
        size, frequencies = int(draw.integers(1, 60)), draw.integers(0, 5, 1 << 16)
        drawn = draw.permutation(np.arange(-100, 100))
        a, start = drawn[:size], int(draw.integers(0, size // 4 + 1))
        b = drawn[start : start + size + int(draw.integers(-start, 5))]
        common = len(np.intersect1d(a, b))
        if common >= 0.8 * (len(a) + len(b) - common):
            assert len(np.intersect1d(rarest(a, frequencies), rarest(b, frequencies)))


def _best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    spaces: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [s for s in spaces if s >= length]
        if fitting:
            spaces.remove(min(fitting))
        spaces.append((min(fitting) if fitting else capacity) - length)
    return len(spaces)


def test_sequences_are_gapless(spark):
    draw = random.Random(2)
    rows = [(i, draw.choice([3, 3, 5, 8, 20, draw.randint(1, 20)]), "x") for i in range(500)] + [(500, None, "x"), (501, 21, "x")]
    packed = pack(spark.createDataFrame(rows, "id long, length int, offset string"), capacity=20).collect()
    assert len(packed) == len(rows)
    sequences: dict[int, list] = {}
    for row in packed:
        if row.id < 500:
            sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
        else:
            assert row.sequence_id is None and row.offset is None
    for pieces in sequences.values():
        filled = 0
        for offset, length in sorted(pieces):
            assert offset == filled
            filled += length
        assert filled <= 20
    assert len(sequences) <= _best_fit_decreasing([n for _, n, _ in rows[:500]], 20)


def test_revisits_take_the_latest_earlier_response(spark):
    at = dt.datetime(2024, 5, 1)
    day = dt.timedelta(days=1)
    rows = [
        (1, "http://www.a.example/x/", at, 200, {"etag": "1", "content-type": "t", "date": "d1"}, "old"),
        (2, "https://a.example/x#top", at + day, 200, {"etag": "2", "content-type": "t", "date": "d2"}, "new"),
        (3, "https://A.example/x", at + 3 * day, 304, {"etag": "2", "date": "d3", "content-type": "no"}, None),
        (4, "https://a.example/x", at + 4 * day, 304, {"etag": "9"}, None),
        (5, "https://a.example/x", at - day, 304, None, None),
        (6, None, at, 304, None, None),
        (7, "https://a.example/x", at, 304, None, None),
    ]
    schema = "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, body string"
    got = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    assert {k: (r.response_id, r.outcome, r.body) for k, r in got.items()} == {
        3: (2, "resolved", "new"), 4: (2, "changed", None), 5: (None, "missing", None),
        6: (None, "missing", None), 7: (1, "resolved", "old"),
    }
    assert got[3].headers == {"etag": "2", "content-type": "t", "date": "d3"}


def test_rows_without_a_match_stay_out_of_the_join(spark):
    rows = spark.range(-500, 20_000).selectExpr("id", "'x' AS note").union(spark.sql("SELECT CAST(NULL AS BIGINT), 'x'"))
    ids = spark.range(0, 40_000, 100).union(spark.sql("SELECT CAST(NULL AS BIGINT)"))
    left = possible_matches(rows, ids, "id")
    found = {r.id for r in left.collect()}
    assert set(range(0, 20_000, 100)) <= found and len(found) < 220 and None not in found
    assert left.columns == rows.columns
    assert possible_matches(rows, ids.limit(0), "id").count() == 0


def test_unlabelled_texts_stay(spark):
    rows = [(1, "some words", None), (2, "12 !?", None), (3, None, None), (4, "слова", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 4]


def test_texts_with_the_same_id_stay(spark):
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in "abcd"]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[3]), (7, texts[3])]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == list(zip(texts, [None, None, 7, 7]))


def test_pipeline_packs_what_it_keeps(spark, sf001):
    packed = corpus_pipeline.run(spark, sf001)
    documents = spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert 0.5 * documents < packed.select("doc_id").distinct().count() < documents
