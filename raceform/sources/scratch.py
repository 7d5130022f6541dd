"""Materialize intermediate tables to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from raceform.errors import RaceformError
from raceform.session import is_local_mode, releasing_shuffles
from raceform.sources.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def checkpoint_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``, which Spark's own checkpoints use too.

    Only a session that runs on a single machine may go without the setting.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RaceformError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = (
            Location(spark, f"file:{tempfile.gettempdir()}")
            .temporary_folder("raceform")
            .uri
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return Location(spark, folder)


def scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Create a folder in shared storage, deleted when the ``scratch_scope`` or application ends."""
    scope = _scope.get()
    return (
        scope.new_folder(prefix)
        if scope
        else checkpoint_folder(spark).temporary_folder(prefix)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables materialized in the block, including via ``run_concurrently``.

    Streaming jobs need one scope per micro-batch, as the application may run indefinitely.
    """
    with checkpoint_folder(spark).folder_for_now("batch") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage, for plans that read it several times.

    It is written as Parquet, which enables column pruning and gives the optimizer accurate size
    statistics.
    """
    return _materialize_in(scratch_folder(df.sparkSession, "table"), df)


def materialize_steps(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it created."""
    folder = scratch_folder(spark, "table")
    with scratch_scope(spark):
        return _materialize_in(folder, build())


@contextmanager
def succession(
    spark: SparkSession, keep: int = 1
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` function for loops that retains only the latest ``keep`` tables.

    The remaining tables are deleted when the block exits.
    """
    cleanup_stacks: list[ExitStack] = []

    def materialize_next(df: DataFrame) -> DataFrame:
        cleanup_stacks.append(ExitStack())
        folder = cleanup_stacks[-1].enter_context(
            checkpoint_folder(spark).folder_for_now("step")
        )
        materialized_df = _materialize_in(folder, df)
        while len(cleanup_stacks) > keep:
            cleanup_stacks.pop(0).close()
        return materialized_df

    try:
        yield materialize_next
    finally:
        for stack in cleanup_stacks:
            stack.close()


def _materialize_in(folder: Location, df: DataFrame) -> DataFrame:
    path = f"{folder}/rows"
    with releasing_shuffles(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
