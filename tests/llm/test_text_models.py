"""Operators that work on one text at a time.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hirelake.llm.bpe_automaton import BpeAutomaton, decode, document_tokens, encode
from hirelake.llm.corpus import labelled_sample
from hirelake.llm.fingerprints import fingerprint, likeness, winnow
from hirelake.llm.language_id import document_languages, language_of, train_filter
from hirelake.llm.packing import WordTokenizer, plan_sequences
from hirelake.llm.quality_chain import document_quality, train_chain
from hirelake.llm.quality_rules import SPACE, judge_quality
from hirelake.llm.toxicity import Lexicon, document_toxicity, learn_lexicon

ODD_TEXTS = [None, "", " \n\t ", "a", "\n\nx\n", "é" * 3000, "word " * 30_000, "¿?!", "日本語 текст 😀"]


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Odd texts, one of them twice, beside columns whose names operators also use."""
    rows = [(i, t, 1.0, "x") for i, t in enumerate([*ODD_TEXTS, "a"])] + [(None, "a", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score double, quality string")


def _definition(name: str) -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _random_texts(n: int) -> list[str]:
    draw = random.Random(7)
    pools = ["aab the ing", " \t\n\r 　.a", "áéß日к٣²\U0001f600́'sre'll", "".join(map(chr, range(32, 127)))]
    texts = ["".join(draw.choice(draw.choice(pools)) for _ in range(draw.randint(0, 30))) for _ in range(n)]
    return texts + ["<|endoftext|>", "a<|endoftext|> b", "a" * 5000]


def test_automaton_encodes_as_the_library_does():
    definition = _definition("byte_bpe_50k.json")
    automaton, library = BpeAutomaton.from_json(definition), Tokenizer.from_str(definition)
    for text in _random_texts(3000):
        ids = automaton.encode(text).tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids, ascii(text)
        assert automaton.decode(ids) == text


def test_automaton_follows_merge_order():
    vocab = {c: i for i, c in enumerate("abc")} | {"aa": 3, "ab": 4, "aab": 5}
    automaton = BpeAutomaton(vocab, [("a", "a"), ("a", "b"), ("aa", "b")], {})
    spelt = [[automaton.labels[i].decode() for i in automaton.encode_word(w)] for w in (b"aaa", b"aab", b"ab", b"aaab")]
    assert spelt == [["aa", "a"], ["aab"], ["ab"], ["aa", "ab"]]


def test_tokens_round_trip_in_spark(odd_rows):
    automaton = BpeAutomaton.from_json(_definition("byte_bpe_50k.json"))
    encoded = odd_rows.select("text", encode(F.col("text"), automaton).alias("ids"))
    for row in encoded.select("text", decode(F.col("ids"), automaton).alias("back")).collect():
        assert row.back == (row.text or "")


def test_documents_are_encoded_and_decoded_in_one_worker(spark, scratch):
    texts = ["Straße <|endoftext|> 12", None, "", "\U0001f600 a  b"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    tokens, library = document_tokens(spark, scratch), Tokenizer.from_str(_definition("byte_bpe_50k.json"))
    for row in tokens.collect():
        text = texts[row.doc_id] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert row.n_tokens == len(ids) and row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    plan = tokens._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_words_tokenized_one_by_one_match_whole_texts():
    definition = _definition("word_bpe_49k.json")
    words, library = WordTokenizer(definition).words, Tokenizer.from_str(definition)
    for text in _random_texts(2000):
        ids = np.frombuffer(b"".join(words[w] for w in text.replace("\n", " ").split(" ")), np.uint32).tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids, ascii(text)


def test_latin_lines_are_tokenized_without_a_step_per_word():
    definition = _definition("word_bpe_49k.json")
    tokenizer, library = WordTokenizer(definition), Tokenizer.from_str(definition)
    letters = "".join(map(chr, [*range(0xA1, 0xAD), *range(0xAE, 0x250)]))
    text = f"It's 12\u00bd km,  WE'LL see...\n\n {letters}\n{' '.join(letters)}'s"
    ids = library.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(tokenizer.ids(text), np.uint32).tolist() == ids
    assert not tokenizer.words
    mixed = f"{text} \u6f22\u5b57 e\u0301t\u00e9 <|endoftext|>\nlast"
    assert np.frombuffer(tokenizer.ids(mixed), np.uint32).tolist() == library.encode(mixed, add_special_tokens=False).ids


def test_plan_places_every_piece_once():
    draw = random.Random(5)
    for capacity in [7, 20, 64] * 30:
        lengths = Counter(draw.randint(1, capacity) for _ in range(draw.randint(0, 80)))
        placed = Counter()
        for filling, times in plan_sequences(lengths, capacity):
            assert sum(filling) <= capacity
            for length in filling:
                placed[length] += times
        assert placed == lengths


def test_winnowing_matches_its_definition():
    draw = random.Random(3)
    for _ in range(200):
        text = "".join(draw.choice("ab c,D9é") for _ in range(draw.randint(0, 90)))
        every, places = winnow(text, 5, 1)
        window = min(7, max(len(every), 1))
        chosen = set()
        for start in range(len(every) - window + 1):
            run = every[start : start + window].tolist()
            chosen.add(start + max(i for i, h in enumerate(run) if h == min(run)))
        hashes, positions = winnow(text, 5, 7)
        assert list(zip(hashes, positions)) == [(every[i], places[i]) for i in sorted(chosen)]


def test_equal_texts_have_equal_fingerprints(odd_rows):
    rows = odd_rows.select("text", fingerprint(F.col("text")).alias("f")).collect()
    assert len({str(r.f) for r in rows if r.text == "a"}) == 1
    same = odd_rows.select(likeness(fingerprint(F.col("text")), fingerprint(F.col("text"))).alias("x")).collect()
    assert {r.x for r in same} == {1.0}


def test_quality_measures_match_plain_python(odd_rows):
    import re

    judged = judge_quality(odd_rows).collect()
    assert len(judged) == len(ODD_TEXTS) + 2
    for row in judged:
        words = re.findall(f"[^{SPACE}]+", row.text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        got = row.quality
        assert (got.n_words, got.word_chars, got.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert not got.kept and got.base_failed


def test_stop_words_count_only_in_listed_languages(spark):
    text = " ".join(f"sana{i}" for i in range(60))
    docs = spark.createDataFrame([(c, text) for c in ("fi", "en", "de-AT", None)], "lang string, text string")
    assert [r.lang for r in judge_quality(docs, lang="lang").where("quality.kept").collect()] == ["fi"]


def test_more_than_64_languages():
    words = {f"l{i:03}": f"{chr(0x4E00 + 2 * i)}{chr(0x4E01 + 2 * i)} " * 5 for i in range(130)}
    languages = train_filter(list(words.items()))
    assert [languages.identify(text)[0] for text in words.values()] == list(words)


def test_language_of_odd_texts(odd_rows):
    languages = train_filter([("aa", "the cat and the dog " * 9), ("bb", "der hund und die katze " * 9)])
    found = {r.text: r.f for r in odd_rows.select("text", language_of(F.col("text"), languages).alias("f")).collect()}
    assert [found[t].lang_pred for t in (None, "", "¿?!")] == ["und"] * 3
    assert found["a"].lang_pred in ("aa", "bb")
    assert languages.identify("the dog")[0] == "aa" and languages.identify("die katze")[0] == "bb"
    assert train_filter([]).identify("text") == ("und", 0.0)


def test_lexicon_sees_through_disguises_and_exceptions():
    # Insults made up for the test: the invented word "grobnik".
    sample = [(1, f"you grobnik number {i} goes there now") for i in range(60)]
    sample += [(0, f"a calm day number {i} went by here") for i in range(60)]
    lexicon = learn_lexicon(sample, least_weight=3)
    assert all(lexicon.score(t) >= 0.5 for t in ("you GROBNIK", "a gr0bn1k", "grоbnik"))
    assert lexicon.score("a calm day") == lexicon.score(None) == lexicon.score("") == 0
    assert Lexicon({" trash": 5.0}, 0.1).score("the trash can is full") == 0


def test_entries_inside_exceptions_do_not_count():
    # Texts made up for the test, against a plain search; the long one has 600,000 exceptions.
    lexicon = Lexicon({" trash": 5.0, " can": 2.0, "h c": 1.0}, 0.1)
    assert lexicon.density("trash can") == 0 and lexicon.density("trash can trash") == 5 / 3
    assert lexicon.density("can trash can can") == (2 + 2) / 4
    assert lexicon.density("trash can " * 600_000) == 0


def test_training_texts_are_not_shuffled(spark):
    docs = spark.createDataFrame([(i, f"text {i}" if i % 7 else None) for i in range(400)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2 if i % 5 else None) for i in range(0, 400, 2)] + [(1, 1), (999, 1)], "doc_id long, toxic int")
    sample = labelled_sample(docs, labels, "toxic", per_class=50)
    assert 20 < sum(label == 0 for label, _ in sample) < 80 and (1, "text 1") in sample
    assert all(label == int(text.split()[1]) % 2 for label, text in sample)
    assert labelled_sample(docs, labels.limit(0), "toxic", 5) == []


def test_chain_learns_from_neighbours():
    good, bad = "some words that form a calm line of prose", "### $$$ %%% &&& ### $$$"
    chain = train_chain([(1, "\n".join([good] * 5)), (0, "\n".join([bad] * 5))] * 20, steps=60)
    assert chain.score("\n".join([good] * 3)) > 0.9 > 0.1 > chain.score("\n".join([bad] * 3))
    assert chain.score(None) == chain.score("\n ") == 0
    assert 0 <= train_chain([]).score("x") <= 1


@pytest.mark.parametrize(
    "score, label, target", [(document_quality, "quality", 0.97), (document_toxicity, "toxic", 0.97), (document_languages, "lang", 0.97)]
)
def test_held_out_accuracy(spark, sf001, score, label, target):
    table = "documents" if label == "lang" else "labels"
    truth = spark.read.parquet(f"{sf001}/{table}.parquet").select("doc_id", label)
    rows = score(spark, sf001).where("held_out").join(truth, "doc_id")
    answer = "lang_pred" if label == "lang" else "predicted"
    assert rows.select(F.avg((F.col(answer) == F.col(label)).cast("int"))).first()[0] >= target
