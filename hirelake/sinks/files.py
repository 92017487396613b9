"""Parquet dataset writers: whole replacement, week replacement and staged replacement.

Every writer counts the rows it writes with an Observation attached to the
write itself, so the data is never read a second time to report a count.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WEEK_COLUMN = "week_start"


@dataclass(frozen=True)
class WriteResult:
    path: str
    rows: int
    columns: tuple[str, ...]


def observed_metrics(obs: Observation) -> dict:
    """The metrics an Observation collected during its action.

    When the action's input has no partitions at all (for example a week whose
    partitions were all pruned), no task runs and Spark reports no metrics;
    such a write wrote no rows, so the result is an empty dict.
    """
    try:
        return dict(obs.get)
    except Exception as err:
        if "toPyRow" in str(err):
            return {}
        raise


def _observed(df: DataFrame) -> tuple[DataFrame, Observation]:
    obs = Observation(f"write_{uuid.uuid4().hex}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def write_dataset(df: DataFrame, path: str, mode: str = "overwrite") -> WriteResult:
    """Write df as a Parquet dataset at path, replacing it by default."""
    observed, obs = _observed(df)
    observed.write.mode(mode).option("partitionOverwriteMode", "static").parquet(path)
    return WriteResult(path, int(observed_metrics(obs).get("rows", 0)), tuple(df.columns))


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _filesystem(spark, path)
    return bool(fs.exists(hadoop_path))


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """The names of the files and folders in a folder, sorted; none if it does not exist."""
    fs, folder = _filesystem(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(folder)) if fs.exists(folder) else []


def _week_folder(path: str, week_col: str, week: dt.date) -> str:
    return f"{path}/{week_col}={week.isoformat()}"


def write_weeks(
    df: DataFrame,
    path: str,
    weeks: list[dt.date],
    week_col: str = WEEK_COLUMN,
    whole: bool = False,
    arranged: bool = False,
) -> WriteResult:
    """Replace the listed weeks of a week-partitioned dataset with df's rows.

    Weeks with rows are replaced by one dynamic-overwrite write, leaving
    every other stored week untouched; with `whole`, df is the whole dataset
    and all other weeks go.  Listed weeks without rows are stored as empty
    weeks, so a rerun of an emptied week never leaves stale data behind and
    the week can be read.  With `arranged`, df's partitions already hold few weeks
    each and are written as they are.  The write is idempotent: rerunning it with the same rows
    gives the same stored data.  The set of weeks written is observed on the
    write itself; it is bounded by the number of weeks, not by the rows.
    """
    spark = df.sparkSession
    obs = Observation(f"weeks_{uuid.uuid4().hex}")
    observed = df.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.collect_set(F.col(week_col).cast("string")).alias("weeks"),
    )
    (
        (observed if arranged else observed.hint("rebalance", week_col))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if whole else "dynamic")
        .partitionBy(week_col)
        .parquet(path)
    )
    metrics = observed_metrics(obs)
    written = {dt.date.fromisoformat(w) for w in (metrics.get("weeks") or [])}
    emptied = sorted(set(weeks) - written)
    stale = []
    for week in emptied:
        fs, folder = _filesystem(spark, _week_folder(path, week_col, week))
        if fs.exists(folder):
            stale.append(week)
        else:
            fs.mkdirs(folder)
    if stale:
        data_schema = StructType([f for f in df.schema.fields if f.name != week_col])
        empty = spark.createDataFrame([], data_schema)
        for week in stale:
            empty.write.mode("overwrite").parquet(_week_folder(path, week_col, week))
    return WriteResult(path, int(metrics.get("rows", 0)), tuple(df.columns))


def _side_folder(path: str, kind: str) -> str:
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/{kind}/{name}-{uuid.uuid4().hex[:12]}"


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, folder = _filesystem(spark, target)
    fs.mkdirs(folder.getParent())
    if not fs.rename(_filesystem(spark, source)[1], folder):
        raise OSError(f"could not move {source} to {target}")


def replace_staged(df: DataFrame, path: str) -> WriteResult:
    """Replace a dataset by a new version that is written once, in full, beside it.

    A failure while the rows are computed or written leaves the stored dataset
    as it was.  Then the folders change places: the earlier version moves to
    `_replaced/`, where it stays until its owner removes it, and the new one
    takes its name.  If that fails, the earlier version moves back.  df may
    read the dataset that it replaces.
    """
    spark = df.sparkSession
    stage, earlier = _side_folder(path, "_staging"), _side_folder(path, "_replaced")
    staged = write_dataset(df, stage)
    replaces = path_exists(spark, path)
    if replaces:
        _move(spark, path, earlier)
    try:
        _move(spark, stage, path)
    except BaseException:
        if replaces:
            _move(spark, earlier, path)
        raise
    spark.catalog.refreshByPath(path)
    return WriteResult(path, staged.rows, staged.columns)
