"""Exact duplicates by a lasting index of text digests.

The index is a Parquet table of SHA-256 digests, bucketed and sorted by digest,
that outlives the jobs using it.  A delivery of texts is reduced to one row per
digest, a sort-merge anti-join with the index leaves the digests that are new,
and those are appended.  The join reads the index bucket by bucket, so only the
delivery is shuffled, however large the index has grown.

Adding a delivery again changes nothing, also after a run that stopped while
it was appending.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.corpus import read_corpus
from hirelake.session import run_folder
from hirelake.sinks.files import list_folder


def text_digest(text: str) -> Column:
    """SHA-256 of the UTF-8 bytes of a text; NULL counts as an empty text."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256))


class DigestIndex:
    """One row (digest, keep) per text seen so far, stored at `folder`.

    `keep` identifies the row that stays for that text; `keep_type` is its SQL
    type.  A new index gets `buckets` buckets, by default as many as the
    session has shuffle partitions; an existing one keeps its own number.
    """

    def __init__(self, spark: SparkSession, folder: str, keep_type: str = "bigint", buckets: int | None = None):
        known = [int(m[1]) for name in list_folder(spark, folder) if (m := re.fullmatch(r"buckets=(\d+)", name))]
        self.spark = spark
        self.buckets = known[0] if known else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.path = f"{folder.rstrip('/')}/buckets={self.buckets}"
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self.table} (digest BINARY, keep {keep_type}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{self.path}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def new(self, delivery: DataFrame) -> DataFrame:
        """The texts of a delivery (digest, keep) that the index lacks, one row each, with the greatest `keep`."""
        texts = delivery.groupBy("digest").agg(F.max("keep").alias("keep"))
        return texts.repartition(self.buckets, "digest").join(self.read().hint("merge"), "digest", "left_anti")

    def add(self, delivery: DataFrame) -> None:
        """Append the texts of a delivery that the index lacks."""
        self.new(delivery).select("digest", "keep").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)

    def close(self) -> None:
        """Take the index out of the session's catalog; its files stay."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")


def label_copies(digests: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """`digests` (digest, keep) with group_size and `first`, the `keep` that the index holds for the text.

    Copies are counted before the shuffle.  The groups are stored in `folder`,
    so that both sides of the last join are shuffled for it, and Spark can split
    a text with very many copies over several tasks.
    """
    sizes = digests.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"))
    index.withColumnRenamed("keep", "first").join(sizes, "digest").write.parquet(folder)
    return digests.join(digests.sparkSession.read.parquet(folder), "digest")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the equal one that stays: the one with the greatest doc_id.

    Texts are equal if they are identical; NULL counts as empty.  The
    documents come in two deliveries, greater ids first, as the index keeps
    what it saw first.  Of rows with the same id and text exactly one is kept;
    a NULL id counts as the least.
    """
    run = run_folder(spark, "document_copies")
    row = F.struct("doc_id", F.monotonically_increasing_id().alias("row"))
    read_corpus(spark, folder).select(text_digest("text").alias("digest"), row.alias("keep")).write.parquet(f"{run}/digests")
    digests = spark.read.parquet(f"{run}/digests")
    middle = digests.agg(F.expr("min(keep.doc_id) / 2 + max(keep.doc_id) / 2")).first()[0] or 0
    late = F.coalesce(F.col("keep.doc_id") >= middle, F.lit(False))
    index = DigestIndex(spark, f"{run}/index", "STRUCT<doc_id: BIGINT, row: BIGINT>")
    index.add(digests.where(late))
    index.add(digests.where(~late))
    labelled = label_copies(digests, index.read(), f"{run}/groups")
    index.close()
    return labelled.select(
        "keep.doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("keep.row") == F.col("first.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
