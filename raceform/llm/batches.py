"""Helpers for processing text in size-limited Arrow batches and broadcasting models."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from raceform.llm.arrays import lengths_to_offsets, ensure_array

# Small enough for a slice's working arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 18

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the session already configures a limit.

    Each task holds several off-heap copies of a batch (64 MB by default) across the JVM and Python.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total weight up to ``limit``; oversized items get their own."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts, so memory scales with the longest text, not the batch size."""
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, slice_bytes
    )


def make_text_udf(
    func: Callable[..., pa.Array],
    return_type: DataType | str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``func(texts, *others)``, which must return one value per text."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        arrays = [ensure_array(column) for column in columns]
        slices = list(iter_text_slices(arrays[0], slice_bytes)) or [slice(0, 0)]
        return pa.concat_arrays(
            [func(*[array[chunk] for array in arrays]) for chunk in slices]
        )

    _limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply_in_slices, return_type)


def map_batches(df: DataFrame, func: Callable, schema: DataType | str) -> DataFrame:
    """Run ``mapInArrow`` with a capped batch size, for rows that contain full texts."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition, which Spark's default pickling omits."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
