"""Jobs that build and incrementally update the feature tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raceform.functions.dates import loaded_before
from raceform.jobs.storage import SECOND_LOAD
from raceform.operators.layout import canonical_sort
from raceform.plans import features
from raceform.plans.features import FORM_FEATURES, QUALIFYING_FEATURES, TARGETS, Mode
from raceform.plans.versions import latest, newer_rows
from raceform.schemas import RACE_KEYS, RESULT_KEY
from raceform.sources.scratch import materialize
from raceform.sources.seasons import SeasonTable
from raceform.sources.warehouse import Warehouse

_DRIVER_COLUMNS = ("driver_id", "driver", "team", "make", "start_pos")
_POSTQUAL_DERIVED_COLUMNS = (
    *TARGETS,
    *FORM_FEATURES,
    *QUALIFYING_FEATURES,
    "start_bucket",
)
PREQUAL_COLUMNS = (
    *RACE_KEYS,
    "race_date",
    "track_type",
    *_DRIVER_COLUMNS,
    *TARGETS,
    *FORM_FEATURES,
)
POSTQUAL_COLUMNS = (
    *RACE_KEYS,
    "race_date",
    *_DRIVER_COLUMNS,
    "qual_speed",
    *_POSTQUAL_DERIVED_COLUMNS,
)
_SOURCE_COLUMNS = {"row_id", "car_number", "finish_pos", "status", *PREQUAL_COLUMNS}


def _read_current_rows(
    warehouse: Warehouse, table_name: str, all_columns: bool
) -> DataFrame:
    df = warehouse.current(table_name)
    return (
        df
        if all_columns
        else df.select(*[c for c in df.columns if c in _SOURCE_COLUMNS])
    )


def prequal_features(
    warehouse: Warehouse, *, unknown_as_null: bool = False, all_columns: bool = False
) -> DataFrame:
    """Build features from current results, with ``PREQUAL_COLUMNS`` or ``all_columns``."""
    results_df = _read_current_rows(warehouse, "race_results", all_columns)
    return features.prequal_features(results_df, unknown_as_null=unknown_as_null)


def postqual_features(warehouse: Warehouse, *, all_columns: bool = False) -> DataFrame:
    """Build features from results and entries, with ``POSTQUAL_COLUMNS`` or ``all_columns``."""
    return features.postqual_features(
        _read_current_rows(warehouse, "race_results", all_columns),
        _read_current_rows(warehouse, "race_entries", all_columns),
        warehouse.current_if_any("race_qualifying"),
    )


def featurize(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    mode: Mode = "prequal",
    table: str = "master",
    unknown_as_null: bool = False,
) -> DataFrame:
    """Add targets and rolling form to any results or master table and write it to ``features``."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    source_df = warehouse.find(table)
    histories = features.driver_history_slices(source_df)
    current_df = latest(source_df) if "sked_id" in source_df.columns else source_df
    df = features.featurize(
        current_df, mode, unknown_as_null=unknown_as_null, histories=histories
    )
    return warehouse.publish("features", canonical_sort(df))


def featurize_prequal(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each result with the driver's pre-race form to ``features_prequal``."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    features_df = canonical_sort(prequal_features(warehouse, all_columns=True))
    return warehouse.publish("features_prequal", features_df).select(*PREQUAL_COLUMNS)


def featurize_postqual(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write results and entries with race and qualifying form to ``features_postqual``."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    results_df, entries_df = map(warehouse.current, ("race_results", "race_entries"))
    qualifying_df = warehouse.current_if_any("race_qualifying")
    features_df = features.sorted_postqual_features(
        results_df, entries_df, qualifying_df
    )
    return warehouse.publish("features_postqual", features_df).select(*POSTQUAL_COLUMNS)


def featurize_known_only(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute flags and rolling rates, excluding unknown outcomes instead of counting them as 0."""
    features_df = prequal_features(
        Warehouse(spark, data_dir, out_dir), unknown_as_null=True
    )
    rate_cols = [name for name in FORM_FEATURES if "_rate_" in name]
    return features_df.select(*RESULT_KEY, *TARGETS, *rate_cols).drop("target_finish")


def refresh_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    second_load: date = SECOND_LOAD,
) -> DataFrame:
    """Upsert rows loaded since ``second_load`` into ``features_by_season`` and return the changes.

    If the table does not exist, it is first built from the earlier rows. Only drivers with newer
    rows are recomputed and only changed seasons are rewritten. The result matches a full rebuild.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    results_df = warehouse.given("race_results")
    is_initial_load = loaded_before(second_load)
    table = SeasonTable(warehouse.outputs / "features_by_season", RESULT_KEY)
    if not table.exists():
        table.upsert(features.prequal_features(results_df.filter(is_initial_load)))
    existing_df = table.read()
    incremental_df = materialize(
        newer_rows(results_df.filter(~is_initial_load), existing_df)
    )
    updates_df = materialize(features.feature_updates(existing_df, incremental_df))
    table.upsert(updates_df.drop("change_kind"))
    return updates_df.filter(F.col("change_kind").isNotNull()).select(
        *RESULT_KEY,
        "change_kind",
        "race_date",
        "target_finish",
        "target_dnf",
        *FORM_FEATURES,
    )
