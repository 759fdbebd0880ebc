"""Helpers for SparkSession creation, checkpointing and running Spark actions concurrently."""

import tempfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 10

_SETTINGS = {
    "spark.ui.enabled": "false",
    # Adaptive query execution splits skewed dates in writes and skewed keys in shuffle joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Let months with the same schema reuse generated code, so it is compiled only once.
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession, by default on the master set by ``spark-submit``."""
    builder = SparkSession.builder.appName("farehouse")
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode SparkSession with one shuffle partition per core."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.sql.shuffle.partitions": str(cores),
            # In local mode, listing partitions on the driver is faster than one task per directory.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
            "spark.ui.showConsoleProgress": "false",
            **(settings or {}),
        }
    )


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting it on the SparkContext if needed.

    It is configured by ``spark.checkpoint.dir`` and must be accessible to all executors. Only a
    local-mode session may leave it unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_single_machine(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="farehouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item in a thread pool and return the results in input order.

    This keeps the cluster busy while a job plans, commits or waits on a straggler task. On failure,
    pending actions are cancelled and the exception is raised once running actions have finished.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
