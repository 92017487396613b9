"""Alignment of two tokenizers against plain loops.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hirelake.llm.token_alignment import TokenizerPair, align_corpus, overlapping_tokens, tokenizer_files

SCHEMA = "doc_id long, text string, key string, block int"


@pytest.fixture(scope="module")
def files():
    return tokenizer_files()


def _texts() -> list[str | None]:
    draw = random.Random(11)
    words = ["the", "tokens", "überall", "don't", "été", "  ", "\n", "\t\r\n", "123456", "日本語", "😀", "a" * 50, "</s>", "<|endoftext|>"]
    made = [" ".join(draw.choices(words, k=draw.randint(1, 25))) for _ in range(60)]
    return made + [None, "", " ", "\n", "▁x", "x", "x", "word " * 20_000]


def _spans(ids, spelt):
    out, at = [], 0
    for i in ids:
        out.append((at, at + len(spelt[i]), i))
        at += len(spelt[i])
    return out


def _groups(a, b):
    """Lists of tokens of both sides between the offsets at which both end."""
    ends = sorted({end for _, end, _ in a} & {end for _, end, _ in b})
    groups, start = [], 0
    for end in ends:
        groups.append([[t for t in side if start <= t[0] < end] for side in (a, b)] if end - start < 10_000 else None)
        start = end
    return groups


def test_alignment_matches_plain_loops(spark, scratch, files):
    texts, pair = [t for t in _texts() if len(t or "") < 5000], TokenizerPair(*files)
    rows = spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r.doc_id: r for r in align_corpus(rows, files, f"{scratch}/texts").collect()}
    links, groups, held = {}, {}, Counter()
    for i, text in enumerate(texts):
        a, b = pair.encode(text)
        groups[i] = _groups(_spans(a, pair.a_bytes), _spans(b, pair.b_bytes))
        links[i] = Counter((x[2], y[2]) for one, other in groups[i] for x in one for y in other)
        held.update(links[i].keys())
    best = defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        row, own = got[i], links[i]
        spelt = ";".join("|".join(",".join(str(t[2]) for t in side) for side in group) for group in groups[i])
        assert row.groups_sha256 == (hashlib.sha256(spelt.encode()).hexdigest() if spelt else ""), text
        assert (row.n_a, row.n_b) == tuple(map(len, pair.encode(text)))
        assert (row.n_groups, row.n_links) == (len(groups[i]), own.total())
        assert row.n_best == sum(n for (a, b), n in own.items() if held[a, b] == best[a])
        assert row.count_sum == sum(n * held[p] for p, n in own.items())
    assert got[texts.index("▁x")].n_a == got[texts.index(None)].n_links == 0


def test_overlaps_match_plain_loops(spark, files):
    texts, pair = [t for t in _texts() if len(t or "") < 5000], TokenizerPair(*files)
    rows = spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(texts)], SCHEMA)
    got = defaultdict(set)
    for r in overlapping_tokens(rows, files).collect():
        got[r.doc_id].add((r.a_position, r.b_position, r.a_token, r.b_token))
    for i, text in enumerate(texts):
        a, b = (_spans(ids, spelt) for ids, spelt in zip(pair.encode(text), (pair.a_bytes, pair.b_bytes)))
        met = {(m, n, x[2], y[2]) for m, x in enumerate(a) for n, y in enumerate(b) if x[0] < y[1] and y[0] < x[1]}
        assert got[i] == met, text


def test_long_texts_and_no_documents(spark, scratch, files):
    texts = ["word " * 200_000, " " * 300_000, "a" * 100_000, "\n" * 50_000]
    rows = spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in align_corpus(rows, files, f"{scratch}/long").collect()}
    assert got[0].n_a == 200_001 and all(r.n_links >= max(r.n_a, r.n_b) > 0 for r in got.values())
    assert align_corpus(rows.limit(0), files, f"{scratch}/none").collect() == []


def test_stored_batches_are_read_one_or_two_at_a_time(spark, scratch, files):
    draw = random.Random(3)
    words = ["".join(draw.choices("aeinorst", k=draw.randint(2, 9))) for _ in range(20_000)]
    rows = [(i, " ".join(draw.choices(words, k=900)), "k", 1) for i in range(1_300)]
    align_corpus(spark.createDataFrame(rows, SCHEMA).coalesce(1), files, f"{scratch}/texts")
    stored = [pq.ParquetFile(path).metadata for path in Path(scratch, "texts").glob("*.parquet")]
    groups = [file.row_group(i).num_rows for file in stored for i in range(file.num_row_groups)]
    assert sum(groups) > 2 and max(groups) <= 2
