"""Language identification with one Bloom filter for all languages.

Every slot of the filter holds one bit per language, in as many 64-bit words as that takes.  Looking an n-gram up
reads a few slots and combines them with AND, which answers for all languages
at once which of them use the n-gram.  A text's language is the one with the
most of its n-grams, after the expected number of false positives is taken
off each language's count.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.corpus import class_sample, fold_of, read_corpus

UNKNOWN = "und"
NGRAM = 3
PROBES = 3
SLOTS_PER_NGRAM = 8
SPACE = 32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_hashes(text: str) -> np.ndarray:
    """64-bit hashes of the lower-cased letter n-grams of a text, word borders included."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[points]
    if not letter.any():
        return np.empty(0, np.uint64)
    points = np.where(letter, points, SPACE)
    padded = np.concatenate(([SPACE], points, [SPACE])).astype(np.uint64)
    padded = padded[np.append(True, (padded[1:] != SPACE) | (padded[:-1] != SPACE))]
    hashes = np.zeros(max(len(padded) - NGRAM + 1, 0), np.uint64)
    for i in range(NGRAM):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + padded[i : i + len(hashes)]
    hashes = hashes[padded[NGRAM // 2 : NGRAM // 2 + len(hashes)] != SPACE]
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


@dataclass(frozen=True)
class LanguageFilter:
    languages: tuple[str, ...]
    slots: np.ndarray  # a row of slots for every 64 languages, with one bit per language in each slot
    false_positives: np.ndarray  # by language

    @classmethod
    def build(cls, ngrams: dict[str, np.ndarray]) -> LanguageFilter:
        """A filter of each language's n-gram hashes."""
        items = sum(map(len, ngrams.values()))
        size = 1 << max(10, int(items * SLOTS_PER_NGRAM).bit_length())
        slots = np.zeros((-(-len(ngrams) // 64), size), np.uint64)
        filled = []
        for number, hashes in enumerate(ngrams.values()):
            row, bit = slots[number // 64], number % 64
            for place in cls._places(hashes, size):
                row[place] |= np.uint64(1 << bit)
            filled.append(np.mean((row >> np.uint64(bit)) & np.uint64(1)))
        return cls(tuple(ngrams), slots, np.array(filled) ** PROBES)

    @staticmethod
    def _places(hashes: np.ndarray, size: int) -> list[np.ndarray]:
        step = (hashes >> np.uint64(32)) | np.uint64(1)
        return [(hashes + np.uint64(i) * step) & np.uint64(size - 1) for i in range(PROBES)]

    def members(self, hashes: np.ndarray) -> list[np.ndarray]:
        """For every 64 languages, the bit mask of those that contain each n-gram."""
        places = self._places(hashes, self.slots.shape[1])
        return [np.bitwise_and.reduce([row[place] for place in places]) for row in self.slots]

    def identify(self, text: str | None) -> tuple[str, float]:
        """The language and its share of all language hits (0 when nothing was found)."""
        hashes = ngram_hashes(text) if text else ()
        if not len(hashes) or not self.languages:
            return UNKNOWN, 0.0
        counts = []
        for start, members in zip(range(0, len(self.languages), 64), self.members(hashes)):
            masks, times = np.unique(members, return_counts=True)
            bits = (masks[:, None] >> np.arange(min(len(self.languages) - start, 64), dtype=np.uint64)) & np.uint64(1)
            counts.append(times @ bits.astype(np.int64))
        hits = np.concatenate(counts)
        true_hits = np.maximum((hits - len(hashes) * self.false_positives) / (1 - self.false_positives), 0)
        best = int(true_hits.argmax())
        total = float(true_hits.sum())
        return self.languages[best], float(true_hits[best]) / total if total else 0.0


def train_filter(sample: list[tuple[str, str]], least_share: float = 0.25, least_count: int = 2) -> LanguageFilter:
    """Learn each language's n-grams from (language, text) pairs.

    An n-gram belongs to a language if it occurs there at least `least_count`
    times and at `least_share` or more of the rate of the language that uses
    it most, so passages in a foreign language do not blur the filters.
    """
    grouped: dict[str, list[np.ndarray]] = {}
    for language, text in sample:
        grouped.setdefault(language, []).append(ngram_hashes(text))
    counted = {k: np.unique(np.concatenate(v), return_counts=True) for k, v in sorted(grouped.items())}
    known = np.unique(np.concatenate([np.empty(0, np.uint64), *(hashes for hashes, _ in counted.values())]))
    top = np.zeros(len(known))
    rates = {}
    for language, (hashes, times) in counted.items():
        rates[language] = times / max(times.sum(), 1)
        where = np.searchsorted(known, hashes)
        top[where] = np.maximum(top[where], rates[language])
    chosen = {}
    for language, (hashes, times) in counted.items():
        own = rates[language] >= least_share * top[np.searchsorted(known, hashes)]
        chosen[language] = hashes[own & (times >= least_count)]
    return LanguageFilter.build(chosen)


def language_of(text: Column, languages: LanguageFilter) -> Column:
    """A struct (lang_pred, score) for a text column.

    `und` with score 0 for a NULL text or one without letters; ties go to the
    language that sorts first.
    """
    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        found = [languages.identify(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
            names=["lang_pred", "score"],
        )

    # a filter on the result would otherwise work it out a second time, in processes of its own
    return identify.asNondeterministic()(text)


def learn_languages(docs: DataFrame, per_language: int = 400) -> LanguageFilter:
    """Train on about `per_language` documents of each value of `lang`."""
    return train_filter(class_sample(docs, "lang", "doc_id", "text", per_language))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; one fold in four is held out of training."""
    docs = read_corpus(spark, folder)
    held_out = fold_of("doc_id", 4) == 2
    languages = learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), languages).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
