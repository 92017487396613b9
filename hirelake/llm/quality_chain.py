"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad.  The evidence for a line is a set of
coarse measures of itself and of the lines next to it; a chain ties the labels
of neighbouring lines together.  Forward and backward messages give each
line's probability of being good, and a document's score is their mean,
weighted by line length.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.corpus import fold_of, labelled_sample, read_corpus

SIGNS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,'-")
DIGITS = b"0123456789"

# Upper borders of the classes that each measure of a line is sorted into.
BORDERS = {
    "words": (3, 6, 12, 25, 50, 100, 200),
    "word length": (2, 3, 4, 5, 7, 10, 14),
    "distinct words": (0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.95),
    "words repeated at once": (0.001, 0.02, 0.05, 0.1, 0.3, 0.6, 0.9),
    "upper-case words": (0.001, 0.02, 0.05, 0.1, 0.3, 0.6, 0.9),
    "signs per word": (0.001, 0.02, 0.05, 0.1, 0.3, 0.8, 1.5),
    "digits per word": (0.001, 0.02, 0.05, 0.1, 0.3, 0.8, 1.5),
    "seen before in the text": (0.5,),
}
CLASSES = 8
WIDTH = len(BORDERS) * CLASSES
EDGES = np.array([[*b, *[np.inf] * (CLASSES - 1 - len(b))] for b in BORDERS.values()])
LONGEST_CHAIN = 40


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers (one row per line with a word) and line lengths.

    A row holds the classes of the line's measures, then those of the line
    before and of the line after; a missing neighbour has classes of its own.
    """
    measures, lengths, seen = [], [], set()
    for line in (text or "").split("\n"):
        words = line.split()
        if not words:
            continue
        n, plain = len(words), line.encode("utf-8", "replace")
        measures.append(
            (
                n, sum(map(len, words)) / n, len(set(words)) / n, sum(map(eq, words, words[1:])) / n,
                sum(map(str.isupper, words)) / n, (len(plain) - len(plain.translate(None, SIGNS))) / n,
                (len(plain) - len(plain.translate(None, DIGITS))) / n, line in seen,
            )
        )
        lengths.append(len(line))
        seen.add(line)
    if not measures:
        return np.empty((0, 3 * len(BORDERS)), np.int64), np.empty(0)
    classes = (np.array(measures, float)[:, :, None] > EDGES).sum(axis=2) + np.arange(len(BORDERS)) * CLASSES
    none = np.full((1, len(BORDERS)), 3 * WIDTH)
    before, after = np.vstack([none, classes[:-1] + WIDTH]), np.vstack([classes[1:] + 2 * WIDTH, none])
    return np.hstack([classes, before, after]), np.array(lengths, float)


def _softplus(x: float) -> float:
    return x + math.log1p(math.exp(-x)) if x > 0 else math.log1p(math.exp(x))


@dataclass(frozen=True)
class LineChain:
    """Evidence weight of every feature, and the weights of staying good and of staying bad."""

    weights: np.ndarray
    stay_good: float
    stay_bad: float

    def _passed_on(self, odds: float) -> float:
        """What log odds of one line say about the next."""
        return _softplus(odds + self.stay_good) - self.stay_bad - _softplus(odds - self.stay_bad)

    def marginals(self, features: np.ndarray) -> np.ndarray:
        """Each line's probability of being good."""
        evidence = self.weights[features].sum(axis=1).tolist()
        forward, backward, message = [], [], 0.0
        for e in evidence:
            forward.append(e + message)
            message = self._passed_on(forward[-1])
        message = 0.0
        for e in reversed(evidence):
            backward.append(message)
            message = self._passed_on(e + message)
        return 1 / (1 + np.exp(-np.clip(np.add(forward, backward[::-1]), -500, 500)))

    def score(self, text: str | None) -> float:
        """Length-weighted mean of the line probabilities; 0 for a text without words."""
        features, lengths = line_features(text)
        return float(self.marginals(features) @ lengths / lengths.sum()) if len(lengths) else 0.0


def train_chain(sample: Iterable[tuple[int, str]], steps: int = 200, rate: float = 0.1, decay: float = 1e-4) -> LineChain:
    """Fit a chain to (quality, text) pairs by gradient ascent; every line has its document's label.

    Long documents are cut into chains of at most 40 lines.
    """
    chains = []
    for label, text in sample:
        features, _ = line_features(text)
        chains += [(label, features[i : i + LONGEST_CHAIN]) for i in range(0, len(features), LONGEST_CHAIN)]
    size = max((len(f) for _, f in chains), default=1)
    empty = 3 * WIDTH + 1
    lines = np.full((len(chains), size, 3 * len(BORDERS)), empty)
    for row, (_, features) in zip(lines, chains):
        row[: len(features)] = features
    real = lines[:, :, 0] != empty
    good = np.array([bool(label) for label, _ in chains], bool).reshape(-1, 1) & real
    pairs = real[:, 1:]
    same_good, same_bad = (good[:, 1:] & pairs).sum(), (~good[:, 1:] & pairs).sum()
    used = lines[real]

    theta = np.zeros(empty + 3)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        stay_good, stay_bad = theta[-2:]
        evidence = theta[:-2][lines].sum(axis=2) * real

        def passed_on(odds: np.ndarray) -> np.ndarray:
            return np.logaddexp(odds + stay_good, 0) - np.logaddexp(odds, stay_bad)

        forward, backward = evidence.copy(), np.zeros_like(evidence)
        for t in range(1, size):
            forward[:, t] += passed_on(forward[:, t - 1])
        for t in range(size - 2, -1, -1):
            backward[:, t] = np.where(real[:, t + 1], passed_on(evidence[:, t + 1] + backward[:, t + 1]), 0)
        chance = 1 / (1 + np.exp(-np.clip(forward + backward, -500, 500)))
        ahead = (evidence + backward)[:, 1:]
        joint = np.stack([forward[:, :-1] + stay_good + ahead, forward[:, :-1], ahead, np.full_like(ahead, stay_bad)])
        joint = np.exp(joint - joint.max(axis=0))
        joint /= joint.sum(axis=0)
        gradient = np.zeros_like(theta)
        errors = np.repeat((good - chance)[real], used.shape[1])
        gradient[:-2] = np.bincount(used.ravel(), errors, len(theta) - 2)
        gradient[-2:] = same_good - joint[0][pairs].sum(), same_bad - joint[3][pairs].sum()
        gradient = gradient / max(real.sum(), 1) - decay * theta
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        theta += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineChain(theta[:-2], float(theta[-2]), float(theta[-1]))


def quality_of(text: Column, chain: LineChain) -> Column:
    """The quality score of a text column, 0 to 1."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([chain.score(t.as_py()) for t in texts], pa.float64())

    return score(text)


def document_quality(spark: SparkSession, folder: str, per_class: int = 1500) -> DataFrame:
    """Quality of every document, learnt from about `per_class` documents of each label.

    One fold in four is held out of training.
    """
    docs = read_corpus(spark, folder).select("doc_id", "text")
    held_out = fold_of("doc_id", 4) == 2
    labels = read_corpus(spark, folder, "labels").select("doc_id", "quality")
    chain = train_chain(labelled_sample(docs, labels.where(~held_out), "quality", per_class))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_of(F.col("text"), chain).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
