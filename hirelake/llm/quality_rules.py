"""Rule-based quality filter: a table of thresholds compiled into one projection.

Each rule bounds one ratio of two text measures.  `rule_columns` turns the
table into column expressions over the text alone, so a corpus is measured
and judged in a single pass without a shuffle or a user function.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  A NULL text has no words; it and every other
text without words fails.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.corpus import read_corpus

SPACE = r"\x20\x09-\x0D"
SYMBOLS = r"[#*$%&|<>]"

# Languages that the stop words cover.
STOP_WORD_LANGUAGES = ("de", "en", "es", "fr")

# Common function words of English, German, French and Spanish, counted in lower case or capitalised.
STOP_WORDS = (
    "a", "and", "are", "as", "at", "be", "for", "from", "in", "is", "it", "of", "on", "that", "the", "this", "to",
    "was", "with", "das", "dem", "den", "der", "die", "ein", "eine", "ist", "mit", "nicht", "und", "von", "zu",
    "au", "dans", "de", "des", "du", "en", "est", "et", "la", "le", "les", "pour", "que", "qui", "sur", "un", "une",
    "con", "del", "el", "los", "no", "para", "por", "se", "su", "y",
)


@dataclass(frozen=True)
class Rule:
    """A text passes when least <= measure / per <= most; a bound of None is open."""

    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


BASE_RULES = (
    Rule("n_words", least=50),
    Rule("n_repeat_words", per="n_words", most=0.5),
)

# Ratio bounds for running prose: word length, symbols, stop words and lines.
PROSE_RULES = (
    Rule("word_chars", per="n_words", least=2, most=12),
    Rule("n_symbols", per="n_words", most=0.1),
    Rule("n_exclamations", per="n_words", most=0.2),
    Rule("n_stop_words", per="n_words", least=0.05),
    Rule("n_dup_lines", per="n_lines", most=0.5),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once per row, also inside nested lambdas."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Words lying in a three-word window that occurs at least twice in the text.

    Windows are sorted as numbers that hold 40 hash bits above 24 bits of
    position, which brings repeats side by side; neighbours count as repeats
    only if their whole 64-bit hashes agree.
    """
    position_bits = 24
    position_mask = (1 << position_bits) - 1

    def covered(starts: Column) -> Column:
        # a window covers three words, less what the next repeated window covers
        gain = F.transform(starts, lambda s, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - s, F.lit(3))))
        return F.aggregate(gain, F.lit(0), lambda total, g: total + g)

    def repeated(hashes: Column, ordered: Column) -> Column:
        def window(k: Column) -> Column:
            return F.get(hashes, F.get(ordered, k).bitwiseAND(position_mask).cast("int"))

        def is_repeat(w: Column, k: Column) -> Column:
            own = F.get(hashes, w.bitwiseAND(position_mask).cast("int"))
            return F.coalesce(own == window(k + 1), F.lit(False)) | F.coalesce(own == window(k - 1), F.lit(False))

        starts = F.transform(F.filter(ordered, is_repeat), lambda w: w.bitwiseAND(position_mask).cast("int"))
        return let(F.sort_array(starts), covered)

    def count(hashes: Column) -> Column:
        keys = F.transform(hashes, lambda h, i: F.shiftleft(h, position_bits).bitwiseOR(i.cast("long")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(F.sort_array(keys), lambda ordered: repeated(hashes, ordered))
        )

    def window_hash(w: Column, i: Column) -> Column:
        return F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))

    hashes = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), window_hash)
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(let(hashes, count))


def text_measures(text: Column) -> Column:
    """A struct of the counts that rules refer to."""
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACE}]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))

    def measure(words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeat_words(words).cast("long").alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
            F.regexp_count(text, F.lit("!")).cast("long").alias("n_exclamations"),
            F.size(F.filter(words, lambda w: w.isin(*STOP_WORDS, *map(str.capitalize, STOP_WORDS)))).cast("long").alias("n_stop_words"),
        )

    return let(words, lambda w: let(lines, lambda n: measure(w, n)))


def passes(measures: Column, rules: tuple[Rule, ...]) -> Column:
    """True when every rule holds; a ratio per nothing (0 words or lines) fails no bound."""
    verdict = F.lit(True)
    for rule in rules:
        value, unit = measures[rule.measure], measures[rule.per] if rule.per else F.lit(1)
        if rule.least is not None:
            verdict = verdict & (value >= unit * F.lit(rule.least))
        if rule.most is not None:
            verdict = verdict & (value <= unit * F.lit(rule.most))
    return verdict


def judge_quality(
    docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = PROSE_RULES, lang: str | None = None
) -> DataFrame:
    """All rows and columns of `docs` plus a struct `quality`.

    The struct holds the measures, `base_failed` (too short or mostly repeated
    phrases) and `kept` (passes the base rules and every given rule).  An
    existing column of that name is replaced.  If `lang` names a column of
    language codes, rules on stop words hold only for STOP_WORD_LANGUAGES and
    for texts without a code; without it they hold for every text.
    """
    general = tuple(r for r in rules if r.measure != "n_stop_words")
    special = tuple(r for r in rules if r.measure == "n_stop_words")
    foreign = F.lit(False)
    if lang is not None:
        code = F.lower(F.regexp_extract(lang, "^[A-Za-z]*", 0))
        foreign = F.coalesce(~code.isin("", *STOP_WORD_LANGUAGES), F.lit(False))

    def judged(measures: Column) -> Column:
        base = passes(measures, BASE_RULES)
        return measures.withField("base_failed", ~base).withField("kept", base & passes(measures, general) & (foreign | passes(measures, special)))

    # one expression, so that a filter on the verdict measures the text once
    return docs.withColumn("quality", let(text_measures(F.col(text)), judged))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    judged = judge_quality(read_corpus(spark, folder).select("doc_id", "text", "lang"), lang="lang")
    return judged.select("doc_id", *[f"quality.{n}" for n in names])
