"""Spark session configuration and concurrent execution of independent actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance and housekeeping settings only; job results do not depend on them.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Target on-disk bytes per task. Results data is about 20x larger in memory.
TASK_BYTES_SETTING = "spark.raceform.taskBytes"
TASK_BYTES = 8 << 20

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-session stack of previous cleanup settings, one for each active ``releasing_shuffles`` block.
_saved_cleanup_settings: dict[SparkSession, list[str]] = {}
_cleanup_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit.

    In local mode, shuffles use one partition per core unless a partition count is configured.
    """
    builder = SparkSession.builder.appName("raceform").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local_mode(spark) and spark.conf.get(_PARTITIONS_SETTING, None) is None:
        spark.conf.set(_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(_PARTITIONS_SETTING))


def tune_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Size scan and shuffle partitions for ``input_bytes`` so that each task fits in memory.

    Jobs return lazy DataFrames, so the settings persist for the session. This never lowers the
    shuffle partition count or overrides a configured split size, and is a no-op for small inputs.
    """
    task_bytes = int(spark.conf.get(TASK_BYTES_SETTING, str(TASK_BYTES)))
    n_tasks = input_bytes // task_bytes
    if n_tasks > shuffle_partitions(spark):
        spark.conf.set(_PARTITIONS_SETTING, n_tasks)
    if n_tasks > spark.sparkContext.defaultParallelism and not spark.conf.get(
        _SPLIT_SETTING, None
    ):
        spark.conf.set(_SPLIT_SETTING, task_bytes)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each write in the block as soon as it completes.

    The files are not needed once a table is written, but Spark would keep them until the next
    garbage collection. Blocks may overlap across threads; the last to exit restores the setting.
    """
    with _cleanup_lock:
        _saved_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(
                _SHUFFLE_CLEANUP_SETTING, _saved_cleanup_settings[spark].pop()
            )
            if not _saved_cleanup_settings[spark]:
                del _saved_cleanup_settings[spark]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently to use cores that would otherwise be idle.

    Each action runs in a copy of the caller's context, so it inherits the ``scratch_scope``.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
