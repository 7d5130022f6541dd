"""Feature profiling and baseline metrics for screening features before model training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raceform.operators.keyed import union_by_name
from raceform.operators.metrics import binary_metrics, mae

BINARY_TARGETS = ("top10", "dnf")

# Differences beyond this many decimal places are treated as rounding error.
_DECIMALS = 9

# The approximate median has a relative rank error of at most 1 / _MEDIAN_ACCURACY.
_MEDIAN_ACCURACY = 10_000


def _unpivot_features(
    df: DataFrame, id_columns: Sequence[str], feature_columns: Sequence[str]
) -> DataFrame:
    return df.unpivot(list(id_columns), list(feature_columns), "feature_name", "value")


def _explode_targets(column_template: str) -> Column:
    """Explode to ``target_name``, ``label`` and ``forecast``, filling ``{}`` with each target name."""
    forecasts = [
        F.struct(
            F.lit(name).alias("target_name"),
            F.col(f"target_{name}").alias("label"),
            F.col(column_template.format(name)).alias("forecast"),
        )
        for name in BINARY_TARGETS
    ]
    return F.inline(F.array(*forecasts))


def feature_profile(features: DataFrame, feature_columns: Sequence[str]) -> DataFrame:
    """Compute null rate, summary statistics and finish correlation per season and feature."""
    value = F.col("value")
    both_non_null = value.isNotNull() & F.col("target_finish").isNotNull()
    x = F.when(both_non_null, value)
    y = F.when(both_non_null, F.col("target_finish"))
    both_vary = F.least(F.max(x) - F.min(x), F.max(y) - F.min(y)) > 10.0**-_DECIMALS
    correlation = F.covar_pop(x, y) / (F.stddev_pop(x) * F.stddev_pop(y))
    return (
        _unpivot_features(features, ["season", "target_finish"], feature_columns)
        .groupBy("season", "feature_name")
        .agg(
            F.count(value).alias("n_values"),
            F.avg(value.isNull().cast("int")).alias("missing_share"),
            F.avg(value).alias("mean_value"),
            F.stddev_samp(value).alias("std_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.when(both_vary, correlation).alias("finish_corr"),
        )
    )


def forecast_metrics(
    labelled: DataFrame,
    keys: Sequence[str],
    finish_column: str,
    probability_template: str,
) -> DataFrame:
    """Evaluate the non-null forecasts per group and target. ``labelled`` is read twice."""
    regression_metrics = (
        labelled.dropna(subset=finish_column)
        .groupBy(*keys, F.lit("finish").alias("target_name"))
        .agg(
            F.count("*").alias("n_rows"),
            mae("target_finish", finish_column).alias("mae"),
        )
    )
    forecasts = labelled.select(*keys, _explode_targets(probability_template)).dropna(
        subset="forecast"
    )
    classification_metrics = binary_metrics(
        forecasts, "label", "forecast", [*keys, "target_name"]
    )
    return union_by_name(regression_metrics, classification_metrics.drop("n_positive"))


def form_baseline_metrics(labelled: DataFrame) -> DataFrame:
    """Evaluate ten-race form as a baseline forecast per season and target."""
    return forecast_metrics(
        labelled, ["season"], "drv_finish_mean_10", "drv_{}_rate_10"
    )


def form_calibration(labelled: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compare the twenty-race rates with observed event rates in equal-width bins."""
    forecast = F.col("forecast")
    label = F.col("label")
    # Rounding first puts a fraction such as 3/10 on its bin's edge rather than just below it.
    bin_no = F.least(F.floor(F.round(forecast * n_bins, _DECIMALS)), F.lit(n_bins - 1))
    return (
        labelled.select(_explode_targets("drv_{}_rate_20"))
        .filter(forecast.isNotNull())
        .groupBy("target_name", bin_no.cast("int").alias("bin_no"))
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(forecast).alias("mean_forecast"),
            F.avg(label).alias("observed_rate"),
            F.avg((forecast - label) ** 2).alias("brier"),
        )
    )


def feature_auc(labelled: DataFrame, feature_columns: Sequence[str]) -> DataFrame:
    """Compute each feature's AUC for each binary target, ignoring null feature values.

    Values are compared in single precision, which merges those that differ only by rounding and
    keeps the histogram behind each AUC small.
    """
    label_columns = [f"target_{name}" for name in BINARY_TARGETS]
    unpivoted = _unpivot_features(labelled, label_columns, feature_columns).filter(
        F.col("value").isNotNull()
    )
    histogram = unpivoted.groupBy(
        "feature_name", F.col("value").cast("float").alias("value"), *label_columns
    )
    by_target = (
        histogram.count()
        .withColumnsRenamed(dict(zip(label_columns, BINARY_TARGETS)))
        .unpivot(
            ["feature_name", "value", "count"],
            list(BINARY_TARGETS),
            "target_name",
            "label",
        )
    )
    group_keys = ["feature_name", "target_name"]
    metrics = binary_metrics(
        by_target, "label", "value", group_keys, weight=F.col("count")
    ).select(
        *group_keys,
        "n_positive",
        (F.col("n_rows") - F.col("n_positive")).alias("n_negative"),
        F.col("auc").alias("approx_auc"),
    )
    # Keep all-null features in the output.
    expected_keys = (
        labelled.sparkSession.range(1, numPartitions=1)
        .select(F.explode(F.lit(list(feature_columns))).alias("feature_name"))
        .withColumn("target_name", F.explode(F.lit(list(BINARY_TARGETS))))
    )
    return expected_keys.join(metrics, group_keys, "left").fillna(
        0, ["n_positive", "n_negative"]
    )


def approx_medians(df: DataFrame, feature_columns: Sequence[str]) -> DataFrame:
    """Count each feature's values and nulls, and estimate its median with a mergeable sketch."""
    summaries = [
        F.struct(
            F.lit(name).alias("feature_name"),
            F.count(name).alias("n_values"),
            F.count_if(F.isnull(name)).alias("n_missing"),
            F.percentile_approx(name, 0.5, _MEDIAN_ACCURACY).alias("approx_median"),
        )
        for name in feature_columns
    ]
    return df.agg(F.array(*summaries).alias("summaries")).select(F.inline("summaries"))
