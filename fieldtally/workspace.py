"""Intermediate results stored in the cluster's shared folder, where they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

Result = TypeVar("Result")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="fieldtally-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path in the shared folder."""
    return f"{get_shared_folder(spark)}/fieldtally/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to compute it once and truncate its lineage, for reuse by several branches."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Like `materialize`, but via Parquet. Use in loops and for large results when few columns are read.

    A checkpoint inherits the size estimate of its plan, and every self-join squares that
    estimate. Writing a table resets the estimate to the actual size and enables column pruning.
    """
    spark = df.sparkSession
    folder = new_temp_path(spark, "step")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for stages that adaptive execution cannot or must not size by bytes.

    This is the session's setting, capped in local mode, where more tasks than cores bring no benefit.
    """
    configured = int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
    return (
        min(configured, spark.sparkContext.defaultParallelism)
        if _is_local(spark)
        else configured
    )


def run_concurrently(
    spark: SparkSession, tasks: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order."""
    if len(tasks) <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]


def memoize(compute: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe cached wrapper: the first caller computes the result while the others block."""
    lock = threading.Lock()
    cached_compute = cache(compute)

    def get_result() -> Result:
        with lock:
            return cached_compute()

    return get_result


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
