"""Helpers for partitioning DataFrames and sorting them for storage."""

from pyspark.sql import DataFrame

from raceform.operators.keyed import ascending
from raceform.schemas import CANONICAL_ORDER


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, before expensive per-row work.

    These tables compress so well that a single input split can take minutes to process. Large
    inputs already have enough splits and are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def canonical_sort(df: DataFrame) -> DataFrame:
    """Sort a DataFrame for writing by whichever ``CANONICAL_ORDER`` columns it contains."""
    sort_cols = [name for name in CANONICAL_ORDER if name in df.columns]
    return df.orderBy(*ascending(sort_cols)) if sort_cols else df
