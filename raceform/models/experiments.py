"""Top-10 model experiments: weights, season backtests and qualifying feature ablation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raceform.models.inputs import (
    RACE_INPUTS,
    RESULT_INPUTS,
    Split,
    filter_usable_features,
)
from raceform.models.logistic import fit_logistic
from raceform.models.newton import ModelSpec
from raceform.models.predictors import Logistic
from raceform.operators.metrics import binary_metrics
from raceform.operators.statistics import column_medians, exact_medians
from raceform.plans.features import FORM_FEATURES, QUALIFYING_FEATURES

LABEL = "target_top10"

FEATURE_SETS = {
    "form_only": FORM_FEATURES,
    "prequal": RACE_INPUTS,
    "postqual": (*RACE_INPUTS, *QUALIFYING_FEATURES),
}


def fit_top10_weights(
    split: Split, features: Sequence[str] = RESULT_INPUTS
) -> DataFrame:
    """Fit the model and return its intercept and each feature's weight and fill value.

    The result is empty unless the training set contains both classes.
    """
    medians = filter_usable_features(
        column_medians(split.train, features, split.end.n_rows)
    )
    [model] = fit_logistic(split.train, [ModelSpec(LABEL, medians)])
    weights = model.weights if isinstance(model, Logistic) else []
    terms = zip(["intercept", *medians], [None, *medians.values()], weights)
    return split.rows.sparkSession.createDataFrame(
        list(terms), "term string, fill_value double, weight double"
    ).withColumn("n_train", F.lit(split.train.count()).cast("long"))


def _with_probabilities(
    df: DataFrame, train_df: DataFrame, specs: Sequence[ModelSpec]
) -> DataFrame:
    """Fit all specs together and add the i-th model's predicted probability as ``chance_<i>``."""
    for i, (spec, model) in enumerate(zip(specs, fit_logistic(train_df, specs))):
        df = model.add_to(df, f"chance_{i}", spec.medians)
    return df


def _select_by_key(key: str, values: Mapping[object, object], data_type: str) -> Column:
    cases = [F.when(F.col(key) == case, value) for case, value in values.items()]
    return F.coalesce(*cases, F.lit(None)).cast(data_type)


def season_backtest(
    labelled_df: DataFrame, features: Sequence[str] = RESULT_INPUTS
) -> DataFrame:
    """Evaluate each season after the first with a model trained on all earlier seasons."""
    row_counts = dict(labelled_df.groupBy("season").count().collect())
    test_seasons = sorted(row_counts)[1:]
    folds_df = labelled_df.withColumn(
        "tested", F.explode(F.lit(test_seasons).cast("array<int>"))
    )
    medians_df = exact_medians(
        folds_df.filter(F.col("season") < F.col("tested")), features, ["tested"]
    )
    specs = [
        ModelSpec(
            LABEL,
            filter_usable_features({name: row[name] for name in features}),
            within=("season", min(row_counts), row.tested - 1),
        )
        for row in sorted(medians_df.collect())
    ]
    prob_by_season = {
        season: F.col(f"chance_{i}") for i, season in enumerate(test_seasons)
    }
    scored_df = _with_probabilities(
        labelled_df.filter(F.col("season").isin(test_seasons)), labelled_df, specs
    )
    scored_df = scored_df.withColumn(
        "chance", _select_by_key("season", prob_by_season, "double")
    )
    n_train = {
        season: sum(n for s, n in row_counts.items() if s < season)
        for season in test_seasons
    }
    return binary_metrics(scored_df, LABEL, "chance", ["season"]).select(
        "season",
        _select_by_key("season", n_train, "long").alias("n_train"),
        F.col("n_rows").alias("n_test"),
        (F.col("n_positive") / F.col("n_rows")).alias("top10_rate"),
        "auc",
        "brier",
    )


def compare_feature_sets(
    split: Split, feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS
) -> DataFrame:
    """Train one model per feature set and evaluate each on the same test set."""
    medians = split.learn_medians(sorted(set().union(*feature_sets.values())))
    specs = {
        set_name: ModelSpec(
            LABEL, {name: medians[name] for name in features if name in medians}
        )
        for set_name, features in feature_sets.items()
    }
    prob_cols = [
        F.col(f"chance_{i}").alias(set_name) for i, set_name in enumerate(specs)
    ]
    scored_df = _with_probabilities(split.test, split.train, [*specs.values()])
    scored_df = scored_df.unpivot([LABEL], prob_cols, "input_set", "chance")
    n_features = {set_name: len(spec.medians) for set_name, spec in specs.items()}
    return binary_metrics(scored_df, LABEL, "chance", ["input_set"]).select(
        "input_set",
        _select_by_key("input_set", n_features, "int").alias("n_inputs"),
        F.lit(split.train.count()).cast("long").alias("n_train"),
        F.col("n_rows").alias("n_test"),
        "auc",
        "brier",
    )
