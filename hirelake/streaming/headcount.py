"""Latest headcount snapshot per company over a stream of employee count records.

The streaming aggregate keeps, per company, the maximum of (time, employees,
followers) in the state store; in update mode each micro-batch emits only the
companies it changed.  Those rows are stored under their batch id, replacing
that batch's folder, so a replayed batch after a restart overwrites itself
instead of doubling.  Reading takes the maximum again across batches, which
is the latest snapshot overall: a record older than the kept one never
replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirelake.operators.analysis import latest_snapshot
from hirelake.schemas import EMPLOYEE_COUNTS
from hirelake.streaming.postings import read_landing, use_rocksdb_state

BATCH_COLUMN = "batch_id"


def _store_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH_COLUMN, F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(path)
        )

    return write


def start_latest_headcount(
    spark: SparkSession, landing: str, out: str, checkpoints: str, files_per_batch: int | None = None
) -> StreamingQuery:
    use_rocksdb_state(spark)
    stream = read_landing(spark, landing, EMPLOYEE_COUNTS.schema, files_per_batch)
    latest = stream.groupBy("company_id").agg(
        F.max(F.struct("time_recorded", "employee_count", "follower_count")).alias("_s")
    )
    flat = latest.select(
        "company_id",
        F.col("_s.employee_count").alias("employee_count"),
        F.col("_s.follower_count").alias("follower_count"),
        F.col("_s.time_recorded").alias("time_recorded"),
    )
    return (
        flat.writeStream.outputMode("update")
        .foreachBatch(_store_batch(out))
        .option("checkpointLocation", checkpoints)
        .trigger(availableNow=True)
        .start()
    )


def read_latest_headcount(spark: SparkSession, out: str) -> DataFrame:
    return latest_snapshot(spark.read.parquet(out).drop(BATCH_COLUMN))
