"""Streaming ingest of postings: weekly bronze partitions and running weekly counts.

Postings arrive as Parquet files in a landing folder and are read with
Structured Streaming.  Progress lives in checkpoint folders, so a stopped
query restarts where it left off: the file sink's commit log makes the
weekly bronze output exactly-once, and the counting queries rebuild their
aggregates from state kept in the checkpoint.  There is no watermark: a row
that arrives weeks late still lands in (and counts for) its week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hirelake.functions.weeks import week_start_of
from hirelake.schemas import POSTINGS
from hirelake.sinks.files import WEEK_COLUMN

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on executor disk rather than in the JVM heap."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def read_landing(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Landed files as a stream; a batch takes all new files unless files_per_batch bounds it."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def start_weekly_bronze(
    spark: SparkSession,
    landing: str,
    weekly_out: str,
    quarantine_out: str,
    checkpoints: str,
    files_per_batch: int | None = None,
) -> list[StreamingQuery]:
    """Route each posting to its week's bronze partition, or to quarantine when it has no week.

    Both outputs are file sinks, exactly-once through their commit logs; the
    queries process what has landed and stop, and a later start resumes.
    """
    stream = read_landing(spark, landing, POSTINGS.schema, files_per_batch)
    labelled = stream.withColumn(WEEK_COLUMN, week_start_of(F.col("original_listed_time")))
    weekly = (
        labelled.where(F.col(WEEK_COLUMN).isNotNull())
        .writeStream.format("parquet")
        .partitionBy(WEEK_COLUMN)
        .option("checkpointLocation", f"{checkpoints}/weekly")
        .trigger(availableNow=True)
        .start(weekly_out)
    )
    quarantine = (
        labelled.where(F.col(WEEK_COLUMN).isNull())
        .drop(WEEK_COLUMN)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoints}/quarantine")
        .trigger(availableNow=True)
        .start(quarantine_out)
    )
    return [weekly, quarantine]


def _overwrite_into(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def start_weekly_counts(
    spark: SparkSession, landing: str, out: str, checkpoints: str, files_per_batch: int | None = None
) -> list[StreamingQuery]:
    """Running posting rows and distinct jobs per week of first listing.

    Rows per week is a plain streaming count; distinct jobs deduplicates
    (week, job_id) in the state store first, so a week's state is spread over
    all state partitions instead of one set per week.  Each query writes its
    complete result (one row per week) after every micro-batch.
    """
    use_rocksdb_state(spark)
    stream = read_landing(spark, landing, POSTINGS.schema, files_per_batch)
    weeks = stream.select(week_start_of(F.col("original_listed_time")).alias(WEEK_COLUMN), "job_id").where(
        F.col(WEEK_COLUMN).isNotNull()
    )
    rows = weeks.groupBy(WEEK_COLUMN).agg(F.count(F.lit(1)).alias("postings"))
    jobs = weeks.dropDuplicates([WEEK_COLUMN, "job_id"]).groupBy(WEEK_COLUMN).agg(
        F.count(F.lit(1)).alias("distinct_jobs")
    )
    started = []
    for name, agg in (("rows", rows), ("jobs", jobs)):
        started.append(
            agg.writeStream.outputMode("complete")
            .foreachBatch(_overwrite_into(f"{out}/{name}"))
            .option("checkpointLocation", f"{checkpoints}/{name}")
            .trigger(availableNow=True)
            .start()
        )
    return started


def read_weekly_counts(spark: SparkSession, out: str) -> DataFrame:
    rows = spark.read.parquet(f"{out}/rows")
    jobs = spark.read.parquet(f"{out}/jobs")
    return (
        rows.join(jobs, WEEK_COLUMN, "full")
        .select(
            WEEK_COLUMN,
            F.coalesce("postings", F.lit(0)).cast("bigint").alias("postings"),
            F.coalesce("distinct_jobs", F.lit(0)).cast("bigint").alias("distinct_jobs"),
        )
        .orderBy(WEEK_COLUMN)
    )


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait until every query has drained what has landed; raise the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {q.exception()}")
