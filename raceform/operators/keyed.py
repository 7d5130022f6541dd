"""Top-N selection, deduplication and upserts by key.

All of these filter on a row number with a constant limit. For limits up to
``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit in every task before the
shuffle, so even a hot key shuffles at most that many rows per task.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BATCH_COLUMN = "_batch"


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def ascending(columns: Sequence[str]) -> list[Column]:
    """Return ascending sort expressions. Null sorts as the highest value throughout the library."""
    return [F.asc_nulls_last(name) for name in columns]


def descending(columns: Sequence[str]) -> list[Column]:
    """Return descending sort expressions with nulls first, the exact reverse of ``ascending``."""
    return [F.desc_nulls_first(name) for name in columns]


def keep_first(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order``. Null keys compare equal."""
    return top_n_per_key(rows, keys, ascending(order), 1, "_place").drop("_place")


def keep_last(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row by ``order``. Null keys compare equal."""
    return top_n_per_key(rows, keys, descending(order), 1, "_place").drop("_place")


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def union_batches(*batches: DataFrame | None) -> DataFrame:
    """Union batches given oldest first, skipping ``None`` and adding each index as ``BATCH_COLUMN``."""
    indexed = [
        df.withColumn(BATCH_COLUMN, F.lit(i))
        for i, df in enumerate(batches)
        if df is not None
    ]
    return union_by_name(*indexed)


def upsert(
    existing: DataFrame | None, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert new rows and fully replace matching ones. Both inputs must be unique on ``keys``."""
    if existing is None:
        return updates
    return keep_last(union_batches(existing, updates), keys, [BATCH_COLUMN]).drop(
        BATCH_COLUMN
    )
