"""Toxicity scores from a weighted lexicon.

Texts are folded first: letters lose their accents, look-alike letters of
other scripts and digits that stand for letters become the Latin letter they
imitate, and everything else becomes a space.  An Aho-Corasick automaton then
finds every lexicon entry in one pass.  Entries inside an exception phrase do
not count.  The summed weight per word, set against a learnt density, is the
score.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.corpus import fold_of, labelled_sample, read_corpus

# Characters that pass for a Latin letter: digits and signs, then Greek and Cyrillic look-alikes.
LOOKALIKES = {
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "€": "e",
    "l": "i", "ı": "i", "ł": "i", "ø": "o", "đ": "d", "ß": "b",
    "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "а": "a", "в": "b", "е": "e", "з": "e", "и": "u", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o",
    "р": "p", "с": "c", "ѕ": "s", "т": "t", "у": "y", "х": "x", "ԁ": "d", "ԛ": "q", "ԝ": "w",
}

# Phrases in which an otherwise insulting word is harmless.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "circus clown", "scum line")

SHORTEST, LONGEST = 4, 10


class _Folding(dict):
    """Translation table filled as characters turn up."""

    def __missing__(self, point: int) -> str:
        plain = unicodedata.normalize("NFKD", chr(point).lower())
        letters = [LOOKALIKES.get(c, c) for c in plain if not unicodedata.combining(c)]
        self[point] = "".join(c if c.isalpha() else " " for c in letters)
        return self[point]


_FOLDING = _Folding()


def fold(text: str) -> str:
    """Folded words, with one space before and after each."""
    return f" {' '.join(text.translate(_FOLDING).split())} "


@dataclass(frozen=True)
class Lexicon:
    """`weights` by folded entry (word starts, or whole words with a final space) and
    the weight per word at which the score is one half."""

    weights: dict[str, float]
    half_density: float
    exceptions: tuple[str, ...] = EXCEPTIONS

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "automaton"}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            automaton.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            automaton.add_word(fold(phrase), (len(fold(phrase)), None))
        automaton.make_automaton()
        return automaton

    def density(self, text: str | None) -> float:
        """Summed weight of the entries per word of the text."""
        folded = fold(text or "")
        if not self.weights:
            return 0.0
        # Sorted by where they start, exceptions first, so one pass tells which entries lie inside an exception.
        found = sorted((end - size + 1, weight is not None, end, weight or 0.0) for end, (size, weight) in self.automaton.iter(folded))
        total, harmless_up_to = 0.0, -1
        for _, weighs, end, weight in found:
            if not weighs:
                harmless_up_to = max(harmless_up_to, end)
            elif end > harmless_up_to:
                total += weight
        return total / max(folded.count(" ") - 1, 1)

    def score(self, text: str | None) -> float:
        density = self.density(text)
        return density / (density + self.half_density)


def _without_copies(texts: list[str]) -> list[str]:
    """The texts that do not mostly repeat five-word phrases of earlier ones.

    A group of copies would otherwise make its chance words look typical.
    """
    seen: set[int] = set()
    fresh = []
    for text in texts:
        words = text.split()
        phrases = {hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))}
        if 2 * len(phrases & seen) <= len(phrases):
            fresh.append(text)
        seen |= phrases
    return fresh


def learn_lexicon(sample: list[tuple[int, str]], least_docs: int = 4, least_weight: float = 4.0) -> Lexicon:
    """Learn entries and their weights from (toxic, text) pairs.

    Candidates are word starts of 4 to 10 letters and whole words.  The weight
    is the log ratio of the shares of toxic and clean texts that contain the
    entry.  Of entries that extend each other only the heaviest is kept, the
    shortest among equals.
    """

    def entries(text: str) -> set[str]:
        words = set(fold(text).split())
        starts = {f" {w[:n]}" for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)}
        return starts | {f" {w} " for w in words if len(w) > 2}

    toxic = _without_copies([t for label, t in sample if label])
    clean = _without_copies([t for label, t in sample if not label])
    in_toxic = Counter(e for t in toxic for e in entries(t))
    candidates = {e for e, n in in_toxic.items() if n >= least_docs}
    in_clean = Counter(e for t in clean for e in entries(t) & candidates)

    def weight(entry: str) -> float:
        toxic_share = (in_toxic[entry] + 0.5) / (len(toxic) + 1)
        return math.log(toxic_share * (len(clean) + 1) / (in_clean[entry] + 0.5))

    weights: dict[str, float] = {}
    taken: set[str] = set()  # the starts of the chosen entries
    for heaviness, _, entry in sorted((-weight(e), len(e), e) for e in candidates):
        starts = [entry[:n] for n in range(SHORTEST, len(entry) + 1)]
        if -heaviness >= least_weight and entry not in taken and not any(start in weights for start in starts):
            weights[entry] = -heaviness
            taken.update(starts)
    untuned = Lexicon(weights, 1.0)
    return Lexicon(weights, _dividing_density([(untuned.density(t), bool(y)) for y, t in sample]))


def _dividing_density(scored: list[tuple[float, bool]]) -> float:
    """The density that tells toxic from clean texts with the fewest errors, between the two nearest values."""
    scored = sorted(scored)
    errors = best_errors = sum(not toxic for _, toxic in scored)
    best, below = None, 0.0
    for density, toxic in scored:
        if density > below and errors <= best_errors:
            best, best_errors = (below + density) / 2, errors
        errors += 1 if toxic else -1
        below = density
    return best or below or 1.0


def toxicity_of(text: Column, lexicon: Lexicon) -> Column:
    """Toxicity of a text column, 0 to 1; NULL and empty texts score 0."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([lexicon.score(t.as_py()) for t in texts], pa.float64())

    return score(text)


def document_toxicity(spark: SparkSession, folder: str, per_class: int = 2000) -> DataFrame:
    """Toxicity of every document, learnt from about `per_class` documents of each label.

    One fold in five is held out of training.
    """
    docs = read_corpus(spark, folder).select("doc_id", "text")
    held_out = fold_of("doc_id", 5) == 0
    labels = read_corpus(spark, folder, "labels").select("doc_id", "toxic")
    lexicon = learn_lexicon(labelled_sample(docs, labels.where(~held_out), "toxic", per_class))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_of(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
