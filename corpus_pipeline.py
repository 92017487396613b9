"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder), works on all rows that the stage before
kept, and returns them with the columns of `documents`; the last returns the
packed pieces.  `run` stores every stage's result as Parquet and reads it back,
so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.corpus import read_corpus
from hirelake.llm.language_id import UNKNOWN, language_of, learn_languages
from hirelake.llm.line_dedup import drop_repeated_lines
from hirelake.llm.near_duplicates import near_duplicate_groups
from hirelake.llm.packing import pack_documents
from hirelake.llm.quality_rules import judge_quality
from hirelake.session import run_folder


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no language is found, and set `lang` to the one found.

    If the labels of `docs` teach no language, only texts without letters go,
    and `lang` stays as it is.
    """
    languages = learn_languages(docs)
    if not languages.slots.any():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", language_of(F.col("text"), languages))
    kept = found.where((F.col("_found.lang_pred") != UNKNOWN) & (F.col("_found.score") > 0))
    return kept.withColumn("lang", F.col("_found.lang_pred")).select(*docs.columns)


def good_prose(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return judge_quality(docs, lang="lang").where("quality.kept").select(*docs.columns)


def new_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that repeat an earlier line; documents without any other line go."""
    shorter = drop_repeated_lines(docs).where("text != ''")
    return shorter.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Ids may be missing or repeated: a hash of the whole row decides between equal ones.
    """
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64(*docs.columns).alias("row"))
    placed = docs.withColumn("_place", place)
    groups = near_duplicate_groups(placed, key="_place").select(F.col("group_id").alias("_place")).distinct()
    return placed.join(groups, "_place", "left_semi").dropDuplicates(["_place"]).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 4,096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("quality", good_prose),
    ("lines", new_lines),
    ("near duplicates", one_of_each_group),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of `folder`."""
    docs, target = read_corpus(spark, folder), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
