"""Test the complex reports on small inputs against hand-calculated results."""

from datetime import UTC, datetime

import pytest

from raceform.plans.as_known import point_in_time_form
from raceform.plans.features import prequal_features
from raceform.plans.head_to_head import lookup_matchups
from tests.support import input_table, values


def result(race, driver, finish, **extra):
    """Build a result record for race number ``race``, dated day ``7 * race`` of March."""
    schedule = {
        "sked_id": race,
        "season_race_num": race,
        "race_date": f"2024-03-{7 * race:02d}",
    }
    return {
        **schedule,
        "driver": driver,
        "driver_id": driver.lower(),
        "finish_pos": finish,
        **extra,
    }


def test_point_in_time_form_uses_only_data_loaded_before_race_day(spark):
    loads = [(1, 20, 7), (2, 4, 21), (1, 8, 15), (3, 30, 22), (4, 1, 28)]
    rows = [
        result(race, "Ann", finish, loaded_at=datetime(2024, 3, day, 12, tzinfo=UTC))
        for race, finish, day in loads
    ]
    actual = point_in_time_form(input_table(spark, "race_results", rows))
    assert values(
        actual, "sked_id", "n_known", "known_finish_mean_10", "known_top10_rate_10"
    ) == [
        (1, 0, None, None),
        # The correction to race 1 is not loaded until the day after race 2.
        (2, 1, 20.0, 0.0),
        # Race 2 is loaded on the day of race 3, so it misses the point-in-time cutoff.
        (3, 1, 8.0, 1.0),
        (4, 3, 14.0, 2 / 3),
    ]


def test_matchup_lookup_is_case_insensitive_and_reports_missing_driver_or_race(spark):
    rows = [
        result(1, "Ann", 3),
        result(1, "Bo", 10),
        result(2, "Ann", 30),
        result(2, "Bo", 1),
    ]
    matchups = [
        (2, "ANN", "bo"),
        (2, "Bo", "Ann"),
        (1, "Ann", "Bo"),
        (2, "Ann", " Bo"),
        (3, "Ann", "Bo"),
    ]
    requests = [
        dict(zip(("season_race_num", "driver_a", "driver_b"), row)) for row in matchups
    ]
    features = prequal_features(input_table(spark, "race_results", rows))
    actual = lookup_matchups(features, input_table(spark, "matchup_requests", requests))
    assert values(
        actual, "request_id", "outcome", "driver_a_id", "diff_drv_finish_mean_10"
    ) == [
        (1, "ok", "ann", -7.0),
        (2, "ok", "bo", 7.0),
        (3, "ok", "ann", None),
        (4, "no_driver", None, None),
        (5, "no_race", None, None),
    ]
