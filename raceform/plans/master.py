"""The master table: one enriched row per car and race, covering past and upcoming races."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raceform.operators.joins import look_up, suffix_conflicting_columns
from raceform.operators.keyed import BATCH_COLUMN, union_batches, keep_first
from raceform.operators.placed import Lots
from raceform.plans.versions import (
    LOAD_COLUMNS,
    LOAD_NO,
    dedupe_two_keys,
    latest,
    load_order,
)
from raceform.schemas import (
    CAR_COLUMNS,
    QUALIFYING_COLUMNS,
    RACE_CONTEXT,
    RACE_KEYS,
    RESULT_KEY,
)
from raceform.sources.formats import quoted

Preference = Literal["entries", "results"]

_LEADING_COLUMNS = (*RACE_KEYS, *RACE_CONTEXT, *CAR_COLUMNS, "driver_id", "origin")


def merge_results_entries(
    results: DataFrame, entries: DataFrame, prefer: Preference = "entries"
) -> DataFrame:
    """Merge to one row per car and race, keeping the preferred table's entire row on conflict.

    An entry that replaces a result discards the finish; ``reconcile_entries`` lists those cases.
    """
    results = results.withColumn("origin", F.lit("result"))
    entries = entries.withColumn("origin", F.lit("entry"))
    merged = union_batches(
        *{"entries": (results, entries), "results": (entries, results)}[prefer]
    )
    merged = dedupe_two_keys(merged, load_order(merged)).drop(
        BATCH_COLUMN, LOAD_NO, *LOAD_COLUMNS
    )
    leading_columns = [name for name in _LEADING_COLUMNS if name in merged.columns]
    return merged.select(
        *leading_columns,
        *[quoted(c) for c in merged.columns if c not in leading_columns],
    )


def _enrich(
    base: DataFrame,
    table: DataFrame,
    keys: list[str],
    suffix: str,
    join_fn: Callable = look_up,
) -> DataFrame:
    existing_columns = [name for name in base.columns if name not in keys]
    return join_fn(
        base,
        suffix_conflicting_columns(
            latest(table, keys).drop("row_id"), existing_columns, suffix
        ),
        keys,
    )


def join_qualifying(
    base: DataFrame,
    qualifying: DataFrame,
    keep_start: bool = False,
    *,
    lots: Lots | None = None,
) -> DataFrame:
    """Join qualifying starts and speeds. With ``keep_start``, fall back to the base ``start_pos``."""
    with_fallback = base.withColumn(
        "_own_start", F.col("start_pos") if keep_start else F.lit(None)
    )
    grids = qualifying.drop(LOAD_NO)
    join_fn = lots.look_up if lots else look_up
    joined = _enrich(
        with_fallback.drop(*QUALIFYING_COLUMNS),
        grids,
        [*RESULT_KEY],
        "_enrich",
        join_fn,
    )
    return joined.withColumn("start_pos", F.coalesce("start_pos", "_own_start")).drop(
        "_own_start"
    )


def join_race_enrichment(
    base: DataFrame, *tables: DataFrame | None, lots: Lots | None = None
) -> DataFrame:
    """Join each table's latest row per race; conflicting columns get the suffix ``_enrich``.

    Rows that ``join_qualifying`` already partitioned by ``lots`` are not shuffled again.
    """
    existing_columns = [name for name in base.columns if name != "sked_id"]
    combined = None
    # Join the per-race tables to each other first so that the large table is joined only once.
    for table in tables:
        if table is not None:
            table = suffix_conflicting_columns(
                latest(table, ["sked_id"]).drop("row_id"), existing_columns, "_enrich"
            )
            existing_columns += [name for name in table.columns if name != "sked_id"]
            combined = (
                table if combined is None else combined.join(table, "sked_id", "full")
            )
    if combined is None:
        return base
    return (
        lots.look_up_shared(base, combined)
        if lots
        else look_up(base, combined, ["sked_id"])
    )


def join_track_meta(base: DataFrame, tracks: DataFrame) -> DataFrame:
    """Join track attributes by exact name; conflicting columns get the suffix ``_track``.

    A name can also appear under a stale id. Every load numbers its tracks from 1, so a name's
    lowest id is its most recent, and only that row is used.
    """
    if "track_id" in tracks.columns:
        with_id_length = tracks.withColumn("_digits", F.length("track_id"))
        tracks = keep_first(
            with_id_length, ["track_canonical"], ["_digits", "track_id"]
        ).drop("_digits")
    keyed_base = base.withColumn("_name", F.col("track"))
    keyed_tracks = tracks.withColumn("_name", F.col("track_canonical"))
    return _enrich(keyed_base, keyed_tracks, ["_name"], "_track").drop("_name")


def build_master(
    results: DataFrame,
    entries: DataFrame,
    qualifying: DataFrame | None = None,
    race_meta: DataFrame | None = None,
    weather: DataFrame | None = None,
    tracks: DataFrame | None = None,
    *,
    prefer: Preference = "entries",
    keep_start: bool = False,
) -> DataFrame:
    """Merge results and entries, then join each enrichment table provided."""
    master = merge_results_entries(results, entries, prefer)
    lots = None
    if qualifying is not None:
        if race_meta is not None or weather is not None:
            lots = Lots.of(*RESULT_KEY, results, entries, qualifying)
        master = join_qualifying(master, qualifying, keep_start, lots=lots)
    master = join_race_enrichment(master, race_meta, weather, lots=lots)
    return master if tracks is None else join_track_meta(master, tracks)
