"""Deduplicate rows appended by successive loads, keeping the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raceform.operators.joins import join_on, look_up
from raceform.operators.keyed import (
    BATCH_COLUMN,
    union_batches,
    keep_last,
    union_by_name,
)
from raceform.operators.sieve import prefilter_by_keys, resolve_duplicates
from raceform.schemas import FALLBACK_KEY, RESULT_KEY

# Ingestion metadata rather than race data, so these columns are excluded from merged tables.
LOAD_COLUMNS = ("row_id", "loaded_at")

# Number of the load that last wrote a results, entries or qualifying row.
LOAD_NO = "load_no"


def with_load_no(rows: DataFrame) -> DataFrame:
    """Default ``LOAD_NO`` to 0 where it is null or the column is missing."""
    return rows.withColumn(
        LOAD_NO, F.zeroifnull(LOAD_NO) if LOAD_NO in rows.columns else F.lit(0)
    )


def load_order(rows: DataFrame) -> list[str]:
    """Return the columns that define load order. Without ``row_id``, ``driver_id`` breaks ties."""
    return [
        name for name in (BATCH_COLUMN, "row_id", "driver_id") if name in rows.columns
    ]


def latest(rows: DataFrame, keys: Sequence[str] = RESULT_KEY) -> DataFrame:
    """Return the row with the highest ``row_id`` per key.

    Merged tables have no ``row_id`` and are already deduplicated, so they are returned unchanged.
    """
    return keep_last(rows, keys, ["row_id"]) if "row_id" in rows.columns else rows


def deduplicate_stored(rows: DataFrame) -> DataFrame:
    """Apply ``latest`` to a stored table, rescanning it so only duplicate keys are shuffled."""
    return (
        resolve_duplicates(rows, [RESULT_KEY], latest)
        if "row_id" in rows.columns
        else rows
    )


def filter_identified_drivers(rows: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``driver_id``."""
    return rows.filter(F.col("driver_id").isNotNull())


def dedupe_two_keys(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Deduplicate by race and driver ID, then by race, driver name and car, keeping the last row.

    The second pass catches the same car stored under two ID formats. Both passes could share one
    shuffle by race, but a very large race would then be skewed into a single task. ``rows`` is
    scanned several times, and only candidate duplicates are shuffled.
    """

    def deduplicate(candidates: DataFrame) -> DataFrame:
        return keep_last(keep_last(candidates, RESULT_KEY, order), FALLBACK_KEY, order)

    return resolve_duplicates(rows, [RESULT_KEY, FALLBACK_KEY], deduplicate)


def newer_rows(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest incoming rows that have a new key or a higher ``row_id`` than is stored."""
    stored_ids = stored.select(*RESULT_KEY, F.col("row_id").alias("_held"))
    stored_ids = prefilter_by_keys(stored_ids, incoming.select(*RESULT_KEY))
    is_newer = F.col("_held").isNull() | (F.col("row_id") > F.col("_held"))
    return (
        look_up(deduplicate_stored(incoming), stored_ids, RESULT_KEY)
        .filter(is_newer)
        .drop("_held")
    )


def superseded_rows(results: DataFrame) -> DataFrame:
    """Return the rows ``dedupe_two_keys`` drops, each with the matching key and superseding row."""

    def find_superseded(
        rows: DataFrame, keys: Sequence[str], key_name: str
    ) -> DataFrame:
        latest_per_key = rows.groupBy(*keys).agg(
            F.count("*").alias("n_rows"),
            F.max("row_id").alias("winner_row_id"),
            F.max_by("finish_pos", "row_id").alias("winner_finish"),
        )
        duplicates = join_on(
            rows, latest_per_key.filter(F.col("n_rows") > 1), keys, "inner"
        )
        return duplicates.filter(F.col("row_id") != F.col("winner_row_id")).select(
            "row_id",
            *RESULT_KEY,
            F.lit(key_name).alias("dropped_by"),
            "winner_row_id",
            (~F.col("finish_pos").eqNullSafe(F.col("winner_finish"))).alias(
                "finish_differs"
            ),
        )

    return find_superseded(results, RESULT_KEY, "primary_key").unionByName(
        find_superseded(latest(results), FALLBACK_KEY, "fallback_key")
    )


def union_with_stored(
    new_rows: DataFrame, stored: DataFrame, previous: DataFrame | None
) -> DataFrame:
    """Union a job's batched ``new_rows`` with a ``stored`` input and the job's ``previous`` output.

    All previous rows are retained, so later loads can be incremental. The current input takes
    precedence over previous rows that came from an input, while previous rows generated by the job
    are superseded only by new rows.
    """
    stored = stored.withColumn("origin", F.lit("stored"))
    if previous is None:
        return union_batches(stored, new_rows)
    is_from_input = F.col("origin") == "stored"
    merged = union_batches(
        previous.filter(is_from_input),
        stored,
        previous.filter(~is_from_input),
        new_rows,
    )
    # Start with an empty DataFrame to preserve the column order of the initial load.
    return union_by_name(stored.limit(0), merged)
