"""Test batched tree training and scoring against MLlib's row-by-row implementation."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Transformer
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from raceform.models import explain
from raceform.models.predictors import Models, Trees, tree_vector
from raceform.sources.scratch import checkpoint_folder

MEDIANS = {"x": 0.7, "y": 1.0, "z": 3.0}


@pytest.fixture(scope="module")
def rows(spark):
    """Synthetic data with noisy labels derived from three features, one of which has nulls."""
    x, y, z, noise = (
        F.pmod(F.xxhash64("id", F.lit(n)), F.lit(n)) for n in (12, 3, 7, 1009)
    )
    amount = x * y + F.abs(z - 3) + noise / 100
    features = {"x": x / 10, "y": y * 1.0, "z": F.when(F.col("id") % 9 > 0, z * 1.0)}
    labels = {"amount": amount, "high": (amount > 11).cast("int"), "even": F.lit(2.0)}
    return spark.range(5000, numPartitions=2).withColumns(features | labels)


def predict_with_mllib(ensemble, df):
    scored = ensemble.transform(df.withColumn("features", tree_vector(MEDIANS)))
    score = (
        vector_to_array("probability")[1]
        if "probability" in scored.columns
        else "prediction"
    )
    return np.array(scored.orderBy("id").select(score).collect()).ravel()


def predicted(model, df):
    return model.add_to(df, "guess", MEDIANS).toPandas().sort_values("id").guess


def fit_model(estimator, df):
    return estimator.fit(df.withColumn("features", tree_vector(MEDIANS)))


@pytest.mark.parametrize(
    ("kind", "settings"),
    [
        (RandomForestRegressor, {"labelCol": "amount", "maxDepth": 8}),
        (RandomForestRegressor, {"labelCol": "even"}),
        (GBTRegressor, {"labelCol": "amount", "maxIter": 3}),
        (GBTClassifier, {"labelCol": "high", "maxIter": 3}),
    ],
)
def test_batch_predictions_match_mllib(rows, monkeypatch, kind, settings):
    ensemble = fit_model(kind(**settings), rows)
    non_finite_df = rows.replace({0.0: float("nan"), 0.1: float("-inf")}, subset="x")
    expected = predict_with_mllib(ensemble, non_finite_df)
    monkeypatch.setattr(Transformer, "transform", None)
    actual = (
        Trees(ensemble)
        .add_to(non_finite_df, "guess", MEDIANS)
        .toPandas()
        .sort_values("id")
    )
    np.testing.assert_allclose(actual.guess, expected, rtol=1e-14)


def test_feature_effects_are_computed_before_explode(rows):
    ensemble = fit_model(RandomForestRegressor(labelCol="amount"), rows)
    models = Models("baseline", MEDIANS, {"guess": Trees(ensemble)}, None)
    effects = explain.compute_feature_effects(models, "guess", rows, ["id"])
    plan = effects._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("EvalPython") == 1 and plan.index("Generate") < plan.index(
        "EvalPython"
    )
    actual = effects.toPandas().sort_values("id")
    baseline = predict_with_mllib(ensemble, rows)
    for name in MEDIANS:
        ablated = predict_with_mllib(ensemble, rows.withColumn(name, F.lit(None)))
        np.testing.assert_array_equal(
            actual.effect[actual.input_name == name], baseline - ablated
        )
