"""Jobs that prepare and profile training data and evaluate top-10 models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raceform.jobs.features import prequal_features
from raceform.models import experiments, series
from raceform.models.inputs import (
    RESULT_INPUTS,
    Split,
    filter_labelled_rows,
    median_impute,
)
from raceform.operators import split
from raceform.operators.ordered import Slices
from raceform.plans import screening
from raceform.plans.features import (
    TARGETS,
    select_feature_inputs,
    postqual_features,
    with_parsed_dates,
)
from raceform.plans.versions import latest
from raceform.schemas import CANONICAL_ORDER, RESULT_KEY
from raceform.sources.scratch import materialize
from raceform.sources.snapshots import new_version
from raceform.sources.warehouse import Warehouse


def _load_labelled_rows(warehouse: Warehouse) -> DataFrame:
    labelled_df = filter_labelled_rows(prequal_features(warehouse))
    return labelled_df.select(*CANONICAL_ORDER, "series_id", *TARGETS, *RESULT_INPUTS)


def ordered_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    train_share: float = split.TRAIN_FRACTION,
) -> DataFrame:
    """Number results with a finish position chronologically and mark them 'train' or 'test'."""
    df = with_parsed_dates(Warehouse(spark, data_dir, out_dir).current("race_results"))
    labelled_df = filter_labelled_rows(latest(df), "finish_pos")
    split_df = split.ordered_split(
        labelled_df, Slices.of(df, [], CANONICAL_ORDER), train_share
    )
    return split_df.select(*RESULT_KEY, "race_date", "row_pos", "split_name")


def impute_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing features with training medians and save the medians to ``models/medians``."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    data_split = Split.of(materialize(_load_labelled_rows(warehouse)))
    medians = data_split.learn_medians(RESULT_INPUTS)
    with new_version(warehouse.outputs / "models/medians") as version:
        (version.folder / "medians.json").write_json(
            {
                "inputs": list(medians),
                "medians": list(medians.values()),
                "unusable": [name for name in RESULT_INPUTS if name not in medians],
            }
        )
    return median_impute(data_split.rows, RESULT_INPUTS, medians).select(
        *RESULT_KEY,
        data_split.name,
        "target_finish",
        "target_top10",
        *RESULT_INPUTS,
        "n_filled",
    )


def approx_training_medians(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate feature medians in a single pass over the training set."""
    data_split = Split.of(
        materialize(_load_labelled_rows(Warehouse(spark, data_dir, out_dir)))
    )
    return screening.approx_medians(data_split.train, RESULT_INPUTS)


def feature_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile each feature's missing values, spread and correlation with the finish, by season."""
    features_df = prequal_features(Warehouse(spark, data_dir, out_dir))
    return screening.feature_profile(features_df, RESULT_INPUTS)


def approx_feature_auc(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each feature's AUC for top-10 finishes and DNFs."""
    return screening.feature_auc(
        _load_labelled_rows(Warehouse(spark, data_dir, out_dir)), RESULT_INPUTS
    )


def form_baseline_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute per-season baseline metrics for forecasts based on recent form alone."""
    return screening.form_baseline_metrics(
        _load_labelled_rows(Warehouse(spark, data_dir, out_dir))
    )


def form_calibration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate the calibration of rolling top-10 and DNF rates as probabilities."""
    return screening.form_calibration(
        _load_labelled_rows(Warehouse(spark, data_dir, out_dir))
    )


def top10_logistic_weights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the top-10 logistic regression and return each feature's coefficient."""
    labelled_df = materialize(_load_labelled_rows(Warehouse(spark, data_dir, out_dir)))
    return experiments.fit_top10_weights(Split.of(labelled_df))


def season_backtest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backtest the top-10 model on each season, training on the preceding seasons."""
    return experiments.season_backtest(
        materialize(_load_labelled_rows(Warehouse(spark, data_dir, out_dir)))
    )


def compare_feature_modes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure the top-10 model's gain from start position, qualifying speed and qualifying form."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    dfs = (
        select_feature_inputs(warehouse.current(name))
        for name in ("race_results", "race_entries")
    )
    df = postqual_features(*dfs, warehouse.current_if_any("race_qualifying")).select(
        *CANONICAL_ORDER,
        "target_finish",
        experiments.LABEL,
        *experiments.FEATURE_SETS["postqual"],
    )
    return experiments.compare_feature_sets(
        Split.of(materialize(filter_labelled_rows(df)))
    )


def series_top10_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a top-10 model per series, save to ``models/series_top10`` and score the test set."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    df = materialize(
        series.split_by_series(materialize(_load_labelled_rows(warehouse)))
    )
    is_train = F.col("split_name") == "train"
    models = warehouse.publish(
        "models/series_top10", series.fit_series_models(df.filter(is_train))
    )
    return series.score_by_series(models, df.filter(~is_train)).select(
        *RESULT_KEY, "series_id", "target_top10", "is_constant", "prob_top10"
    )
