from pathlib import Path

import pytest
from pyspark.sql import functions as F

from raceform.jobs import features as jobs
from raceform.plans.features import (
    FORM_FEATURES,
    HISTORY_ORDER,
    featurize,
    prequal_features,
    with_parsed_dates,
)
from raceform.schemas import RESULT_KEY
from raceform.sources.seasons import SeasonTable
from raceform.sources.warehouse import Warehouse
from tests.support import assert_same_rows, file_mtimes, values


def make_driver_history(spark, finishes, statuses=None):
    """Build one driver's race history, with no race ID and an optional status column."""
    rows = [
        ("a", 2024, n, f"2024-03-{n:02d}", f) for n, f in enumerate(finishes, start=1)
    ]
    schema = "driver_id string, season int, season_race_num int, race_date string, finish_pos int"
    df = spark.createDataFrame(rows, schema)
    if statuses:
        return df.withColumn(
            "status", F.element_at(F.lit(statuses), F.col("season_race_num"))
        )
    return df


def column_values(df, column):
    return [value for _, value in values(df, "season_race_num", column)]


def test_form_features_use_only_prior_races(spark):
    df = featurize(make_driver_history(spark, [10, 20, 30])).cache()
    assert column_values(df, "drv_finish_mean_5") == [None, 10, 15]
    assert column_values(df, "drv_finish_std_5") == [
        None,
        None,
        pytest.approx(7.071068),
    ]
    assert column_values(df, "drv_top10_rate_5") == [None, 1, 0.5]
    assert column_values(df, "target_dnf") == [0, 0, 0]


def test_null_finishes_count_toward_window_size(spark):
    statuses = ["Running", "Engine", None, "Running", "accident", "Brakes", "Running"]
    df = featurize(
        make_driver_history(spark, [1, 11, None, 5, 30, 10, 2], statuses)
    ).cache()
    assert column_values(df, "drv_finish_mean_5")[1:] == pytest.approx(
        [1, 6, 6, 17 / 3, 11.75, 14]
    )
    assert column_values(df, "drv_top10_rate_5")[1:] == pytest.approx(
        [1, 0.5, 1 / 3, 0.5, 0.4, 0.4]
    )
    assert column_values(df, "drv_dnf_rate_5")[1:] == pytest.approx(
        [0, 0.5, 1 / 3, 0.25, 0.4, 0.4]
    )


def test_qualifying_features_are_null_when_source_columns_are_missing(spark):
    df = featurize(make_driver_history(spark, [1, 2]), "postqual")
    qualifying_columns = ("drv_start_mean_10", "drv_qual_speed_mean_10", "start_bucket")
    assert values(df, *qualifying_columns) == [(None, None, None)] * 2
    with pytest.raises(ValueError, match="mode"):
        featurize(df, "warmup")


def test_features_do_not_leak_current_or_future_results(
    spark, messy_dir, cut_small_groups
):
    results_df = with_parsed_dates(Warehouse(spark, messy_dir).given("race_results"))
    races = values(
        prequal_features(results_df).filter("driver_id = 'guest_driver'"),
        *HISTORY_ORDER,
    )
    sort_key_type = results_df.select(*HISTORY_ORDER).schema
    cutoff = F.struct(*map(F.lit, races[len(races) // 2])).cast(sort_key_type)
    sort_key = F.when(F.col("race_date").isNotNull(), F.struct(*HISTORY_ORDER))
    modified_finish = F.when(sort_key >= cutoff, 99.0).otherwise(F.col("finish_pos"))
    baseline_df = prequal_features(results_df)
    modified_df = prequal_features(results_df.withColumn("finish_pos", modified_finish))
    up_to_cutoff = [df.filter(sort_key <= cutoff) for df in (baseline_df, modified_df)]
    assert_same_rows(*[df.select(*RESULT_KEY, *FORM_FEATURES) for df in up_to_cutoff])
    assert values(modified_df, "drv_finish_mean_5") != values(
        baseline_df, "drv_finish_mean_5"
    )


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    spark, messy_dir, out_dir
):
    warehouse = Warehouse(spark, messy_dir, out_dir)
    jobs.refresh_features(spark, messy_dir, out_dir)
    stored_df = SeasonTable(warehouse.outputs / "features_by_season", RESULT_KEY).read()
    assert_same_rows(stored_df, jobs.prequal_features(warehouse, all_columns=True))
    mtimes_before = file_mtimes(Path(out_dir))
    assert jobs.refresh_features(spark, messy_dir, out_dir).count() == 0
    assert file_mtimes(Path(out_dir)) == mtimes_before
