"""Session helpers: a configured SparkSession and the shared scratch folder."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app: str = "kpimart") -> SparkSession:
    """A session with adaptive execution, UTC and Arrow, and without the web UI.

    The master and the number of shuffle partitions stay as the cluster sets
    them unless they are given.
    """
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master is not None:
        builder = builder.master(master)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    A session that runs in one process may leave the setting out: a fresh
    temporary folder then takes its place. On a cluster that folder would be
    another one on each machine, so there the setting is required.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="kpimart-ckpt-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """The path of a new, unique folder under the shared checkpoint folder; its first writer makes it."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def at_once(spark: SparkSession, *tasks: Callable) -> list:
    """Results of functions that run Spark jobs, called side by side.

    Small jobs spend their time on planning and scheduling, so many together take about as long as the longest.
    """
    with ThreadPoolExecutor(len(tasks)) as pool:
        return [done.result() for done in [pool.submit(inheritable_thread_target(spark)(task)) for task in tasks]]


def materialize(df, purpose: str = "stage", max_rows: int = 0, partition_by: str | None = None):
    """Write `df` as a Parquet table in a new folder under the shared checkpoint folder and read it back.

    Files hold at most `max_rows` rows when it is given, and rows of one value of `partition_by`.

    This cuts the lineage like a checkpoint (a lost executor rereads the
    table instead of recomputing the plan) and stores rows columnar and
    compressed, which is cheaper than a row checkpoint for wide batches.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.mode("overwrite").option("maxRecordsPerFile", max_rows).parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.parquet(path)
