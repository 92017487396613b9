"""Session settings and the shared working folder.

Jobs that store datasets need a folder every executor can reach.  It comes
from the session: `spark.hirelake.lakeRoot` when set, else the folder named
by `spark.checkpoint.dir`.  Only a local-mode session with neither setting
gets a private folder of its own, so a cluster job never writes to a
machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor
from typing import Callable, Iterable, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAKE_ROOT_CONF = "spark.hirelake.lakeRoot"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Rows of a digest or a position that are sent to every executor, at most about 100 MB there.
MOST_BROADCAST = 500_000

T = TypeVar("T")


def build_session(app_name: str = "hirelake", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored datasets of this session.

    It is the folder named by spark.checkpoint.dir, else the context's
    checkpoint folder.  Only a local-mode session with neither gets a private
    temporary folder, which becomes its checkpoint folder.
    """
    folder = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} (or {LAKE_ROOT_CONF}) to a folder shared by all executors"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hirelake-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure DataFrame.checkpoint() has the session's shared folder to write to."""
    folder = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def broadcast_if_few(narrow: DataFrame) -> tuple[DataFrame, bool]:
    """Compute narrow rows now and mark them for a broadcast join if they are few; also say whether they are.

    Spark plans a join by estimates made before anything has run, and these
    grow with the table that was read, however few rows are left of it.
    """
    ensure_checkpoint_dir(narrow.sparkSession)
    rows = narrow.checkpoint()
    few = rows.count() <= MOST_BROADCAST
    return (F.broadcast(rows) if few else rows), few


def lake_root(spark: SparkSession) -> str:
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return f"{shared_folder(spark)}/hirelake-lake"


def run_folder(spark: SparkSession, job_name: str) -> str:
    """A fresh folder under the lake root for one run of a job."""
    return f"{lake_root(spark)}/{job_name}-{uuid.uuid4().hex[:12]}"


def run_concurrently(tasks: Iterable[Callable[[], T]], max_workers: int = 8) -> list[T]:
    """Submit independent Spark actions from driver threads so they share the cluster.

    Results come back in task order; the first failure is raised.
    """
    tasks = list(tasks)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
