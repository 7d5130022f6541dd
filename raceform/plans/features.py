"""Target columns and rolling pre-race form features for each driver.

Form is computed over a driver's preceding rows, across seasons and series. The current row's
result is always excluded to prevent target leakage.
"""

from collections.abc import Sequence
from typing import Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from raceform.functions.dates import to_race_date
from raceform.functions.racing import flag, is_dnf, start_bucket
from raceform.operators.joins import join_on, look_up
from raceform.operators.keyed import ascending, union_by_name
from raceform.operators.ordered import Slices, RollingAggregate, with_rolling_aggregates
from raceform.operators.placed import look_up_copartitioned
from raceform.operators.sieve import prefilter_by_keys, anti_join_keys
from raceform.plans.master import build_master
from raceform.plans.versions import deduplicate_stored
from raceform.schemas import (
    CANONICAL_ORDER,
    FALLBACK_KEY,
    RACE_KEYS,
    RESULT_KEY,
    SCHEMAS,
)
from raceform.sources.formats import cast_declared, quoted, add_missing_columns
from raceform.sources.scratch import materialize

Mode = Literal["prequal", "postqual"]

# Sort order for a driver's races. Rows without a valid date sort last.
HISTORY_ORDER = ("race_date", "season_race_num", "season", "sked_id")

SPANS = (5, 10, 20)


def rolling_finish_mean(span: int) -> RollingAggregate:
    return RollingAggregate(f"drv_finish_mean_{span}", F.avg, "target_finish", span)


def rolling_finish_std(span: int) -> RollingAggregate:
    return RollingAggregate(
        f"drv_finish_std_{span}", F.stddev_samp, "target_finish", span
    )


def rolling_top10_rate(span: int) -> RollingAggregate:
    return RollingAggregate(f"drv_top10_rate_{span}", F.avg, "target_top10", span)


def rolling_dnf_rate(span: int) -> RollingAggregate:
    return RollingAggregate(f"drv_dnf_rate_{span}", F.avg, "target_dnf", span)


def rolling_form(spans: Sequence[int] = SPANS) -> list[RollingAggregate]:
    factories = (
        rolling_finish_mean,
        rolling_finish_std,
        rolling_top10_rate,
        rolling_dnf_rate,
    )
    return [factory(span) for span in spans for factory in factories]


def rolling_qualifying(span: int = 10) -> list[RollingAggregate]:
    return [
        RollingAggregate(f"drv_start_mean_{span}", F.avg, "start_pos", span),
        RollingAggregate(f"drv_qual_speed_mean_{span}", F.avg, "qual_speed", span),
    ]


TARGETS = ("target_finish", "target_top10", "target_top5", "target_win", "target_dnf")
FORM_FEATURES = tuple(aggregate.name for aggregate in rolling_form())
QUALIFYING_FEATURES = tuple(aggregate.name for aggregate in rolling_qualifying())

# Recomputing a feature can introduce rounding error; differences within this tolerance are ignored.
CHANGE_TOLERANCE = 1e-6

# These columns are not used by any merge or feature computation.
_DESCRIPTIVE_COLUMNS = {
    *(
        "race_date_text",
        "track",
        "race_name_raw",
        "race_name",
        "track_type",
        "team",
        "make",
    ),
    *("pts", "laps", "led", "source_name", "source_rank", "source_url"),
}

_OUTCOME_INPUTS = StructType(
    [SCHEMAS["race_results"][c] for c in ("finish_pos", "status")]
)
_GRID_INPUTS = StructType(
    [SCHEMAS["race_qualifying"][c] for c in ("start_pos", "qual_speed")]
)


def select_feature_inputs(df: DataFrame) -> DataFrame:
    """Select only the key and feature input columns from results or entries."""
    required_columns = {*RACE_KEYS, *CANONICAL_ORDER, *FALLBACK_KEY, "row_id"}
    required_columns |= {*_OUTCOME_INPUTS.names, "start_pos"}
    return df.select(*[name for name in df.columns if name in required_columns])


def with_parsed_dates(df: DataFrame) -> DataFrame:
    """Parse ``race_date`` as a date. Invalid values become null."""
    if dict(df.dtypes)["race_date"] == "date":
        return df
    return df.withColumn("race_date", to_race_date())


def with_finish_targets(df: DataFrame, *, unknown_as_null: bool = False) -> DataFrame:
    """Add the five targets. Flags for unknown outcomes are 0, or null with ``unknown_as_null``."""
    finish = F.col("finish_pos")
    conditions = {
        "target_top10": finish <= 10,
        "target_top5": finish <= 5,
        "target_win": finish == 1,
        "target_dnf": is_dnf(),
    }
    flags = {
        name: c.cast("int") if unknown_as_null else flag(c)
        for name, c in conditions.items()
    }
    typed_df = add_missing_columns(cast_declared(df, _OUTCOME_INPUTS), _OUTCOME_INPUTS)
    missing_columns = set(typed_df.columns) - set(df.columns)
    return typed_df.withColumns({"target_finish": finish, **flags}).drop(
        *missing_columns
    )


def driver_history_slices(df: DataFrame) -> Slices:
    """Build ordered slices of each driver's races, for ``df`` or any table derived from it."""
    order_columns = [name for name in HISTORY_ORDER if name in df.columns]
    return Slices.of(with_parsed_dates(df), ["driver_id"], order_columns)


def featurize(
    df: DataFrame,
    mode: Mode = "prequal",
    *,
    unknown_as_null: bool = False,
    histories: Slices | None = None,
) -> DataFrame:
    """Add targets and rolling form to a table with one row per race and driver.

    ``postqual`` also adds qualifying form and the start bucket. Rows without a ``driver_id`` get
    null form features. If ``df`` is costly to compute, pass the ``histories`` of its stored source.
    """
    if mode not in get_args(Mode):
        raise ValueError(f"mode must be one of {get_args(Mode)}, not {mode!r}")
    histories = histories or driver_history_slices(df)
    df = with_finish_targets(with_parsed_dates(df), unknown_as_null=unknown_as_null)
    aggregates = rolling_form()
    if mode == "postqual":
        df = add_missing_columns(cast_declared(df, _GRID_INPUTS), _GRID_INPUTS)
        aggregates += rolling_qualifying()
    has_driver = F.col("driver_id").isNotNull()
    feature_columns = {
        agg.name: F.when(has_driver, F.col(agg.name)) for agg in aggregates
    }
    if mode == "postqual":
        feature_columns["start_bucket"] = start_bucket(F.col("start_pos"))
    return with_rolling_aggregates(df, histories, aggregates).withColumns(
        feature_columns
    )


def prequal_features(results: DataFrame, *, unknown_as_null: bool = False) -> DataFrame:
    """Build the pre-qualifying feature table from the current version of each result."""
    histories = driver_history_slices(results)
    return featurize(
        deduplicate_stored(results),
        unknown_as_null=unknown_as_null,
        histories=histories,
    )


def postqual_features(
    results: DataFrame, entries: DataFrame, qualifying: DataFrame | None
) -> DataFrame:
    """Build the post-qualifying feature table from past results and upcoming entries."""
    histories = driver_history_slices(union_by_name(results, entries))
    return featurize(
        build_master(results, entries, qualifying), "postqual", histories=histories
    )


def sorted_postqual_features(
    results: DataFrame, entries: DataFrame, qualifying: DataFrame | None
) -> DataFrame:
    """Return ``postqual_features`` with all columns, sorted in canonical order for writing.

    Descriptive columns make up most of the row size, so they bypass the shuffles by key and by
    driver and are joined back during the sort.
    """
    join_keys = [*CANONICAL_ORDER, "_table", "_row"]
    narrow_tables = []
    descriptive_tables = []
    for table_index, table in enumerate((results, entries)):
        row_id = F.col("row_id") if "row_id" in table.columns else F.lit(0)
        table = table.withColumns({"_table": F.lit(table_index), "_row": row_id})
        null_columns = {
            c: F.lit(None).cast(dtype)
            for c, dtype in table.dtypes
            if c in _DESCRIPTIVE_COLUMNS
        }
        narrow_tables.append(table.withColumns(null_columns))
        descriptive_tables.append(
            with_parsed_dates(table).select(*join_keys, *null_columns)
        )
    features = postqual_features(*narrow_tables, qualifying)
    descriptive_df = union_by_name(*descriptive_tables)
    joined = look_up_copartitioned(
        features.drop(*_DESCRIPTIVE_COLUMNS.intersection(descriptive_df.columns)),
        descriptive_df,
        join_keys,
        lambda df: df.repartitionByRange(*ascending(join_keys)),
    )
    columns = map(quoted, features.drop("_table", "_row").columns)
    return joined.select(*columns).sortWithinPartitions(*ascending(CANONICAL_ORDER))


def upcoming_rows(features: DataFrame, results: DataFrame) -> DataFrame:
    """Return the feature rows of races that have no results yet."""
    return join_on(
        features, results.select("sked_id").distinct(), ["sked_id"], "left_anti"
    )


def upcoming_entrants(
    features: DataFrame, results: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return ``upcoming_rows`` of features built from these tables, without shuffling past races."""
    upcoming_races = upcoming_rows(entries.select("sked_id").distinct(), results)
    return upcoming_rows(
        prefilter_by_keys(features, upcoming_races, like=results), results
    )


def feature_updates(features: DataFrame, new_results: DataFrame) -> DataFrame:
    """Return the rows to upsert into a stored ``prequal`` table for added or replaced results.

    Only the drivers in ``new_results`` are recomputed. ``change_kind`` is 'insert', 'update', or
    null for a reloaded row whose date, outcome and features are unchanged.
    """
    affected_drivers = new_results.select("driver_id").distinct()
    candidates = prefilter_by_keys(features, affected_drivers)
    existing = join_on(
        candidates.drop(*TARGETS, *FORM_FEATURES),
        affected_drivers,
        ["driver_id"],
        "left_semi",
    )
    incoming = with_parsed_dates(new_results)
    history = union_by_name(
        anti_join_keys(materialize(existing), incoming.select(*RESULT_KEY)), incoming
    )
    recomputed = featurize(
        history, histories=driver_history_slices(union_by_name(candidates, incoming))
    )
    recomputed = materialize(recomputed)

    numeric_columns = ("target_finish", "target_dnf", *FORM_FEATURES)
    old = F.col("_old")
    is_unchanged = F.col("race_date").eqNullSafe(old.race_date)
    for name in numeric_columns:
        within_tolerance = F.abs(F.col(name) - old[name]) <= CHANGE_TOLERANCE
        is_unchanged &= F.col(name).eqNullSafe(old[name]) | F.coalesce(
            within_tolerance, F.lit(False)
        )
    compared_columns = ("row_id", "race_date", *numeric_columns)
    old_rows = candidates.select(*RESULT_KEY, F.struct(*compared_columns).alias("_old"))
    changes = materialize(
        look_up(recomputed.select(*RESULT_KEY, *compared_columns), old_rows, RESULT_KEY)
        .withColumn(
            "change_kind", F.when(old.isNull(), "insert").when(~is_unchanged, "update")
        )
        .filter(F.col("change_kind").isNotNull() | (F.col("row_id") != old.row_id))
        .select(*RESULT_KEY, "change_kind")
    )
    upsert_candidates = prefilter_by_keys(recomputed, changes.select(*RESULT_KEY))
    return join_on(upsert_candidates, changes, RESULT_KEY, "inner")
