"""Test top-10 screening jobs and sketch approximations against brute-force references."""

import numpy as np
import pandas as pd
import pytest

from raceform.jobs import screening
from raceform.models.experiments import FEATURE_SETS
from tests.brute_force import LogisticOptimum, auc
from tests.support import run_sql_spec, write_inputs


def labelled_features(data_dir):
    return (
        run_sql_spec(data_dir, "featurize_prequal")
        .to_pandas()
        .dropna(subset="target_finish")
    )


@pytest.fixture(scope="module")
def labelled(tiny_dir):
    return labelled_features(tiny_dir)


def evaluate_reference_model(train, test, feature_cols):
    if test.target_top10.nunique() == 1:
        return np.nan, np.nan
    probabilities = LogisticOptimum(train, feature_cols, "target_top10").chances(test)
    return auc(test.target_top10, probabilities), np.mean(
        (probabilities - test.target_top10) ** 2
    )


def test_single_class_yields_no_weights_and_single_season_yields_no_backtest(
    spark, tmp_path
):
    results = [{"sked_id": n, "driver_id": "a", "finish_pos": 1.0} for n in range(9)]
    data_dir = write_inputs(tmp_path, race_results=results)
    assert screening.top10_logistic_weights(spark, data_dir).count() == 0
    assert screening.season_backtest(spark, data_dir).count() == 0


def test_empty_input_yields_null_auc_for_every_feature(spark, tmp_path):
    actual = screening.approx_feature_auc(spark, str(tmp_path)).collect()
    assert [row[2:] for row in actual] == [(0, 0, None)] * 26
