"""Forecast evaluation metrics, computed for any number of groups at once."""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raceform.operators.statistics import pair_counts, class_counts_by_score


def mae(actual: Column | str, predicted: Column | str) -> Column:
    """Return an aggregate expression for the mean absolute error."""
    return F.avg(F.abs(F.try_subtract(actual, predicted)))


def binary_metrics(
    df: DataFrame,
    label_col: str,
    probability_col: str,
    keys: Sequence[str] = (),
    weight: Column | int = 1,
) -> DataFrame:
    """Compute exact AUC, Brier score and log loss per group; all are null for single-class groups.

    Ties count as half in the AUC. ``weight`` is the number of observations that a row represents.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    p = F.col(probability_col)
    epsilon = F.lit(sys.float_info.epsilon)
    clipped = F.least(F.greatest(p, epsilon), 1 - epsilon)
    # Count pairs as doubles, since the pair count for billions of rows would overflow a long.
    sums = (
        class_counts_by_score(df, keys, probability_col, F.col(label_col) == 1, weight)
        .groupBy(*keys)
        .agg(
            F.sum(positives + negatives).alias("n_rows"),
            F.sum(positives).alias("n_positive"),
            F.sum(positives * (1 - p) ** 2 + negatives * p**2).alias("squared_error"),
            F.sum(-positives * F.log(clipped) - negatives * F.log(1 - clipped)).alias(
                "surprise"
            ),
            *pair_counts("double"),
        )
    )
    metrics = {
        "auc": (F.col("n_right") + F.col("n_tied") / 2) / F.col("n_pairs"),
        "brier": F.col("squared_error") / F.col("n_rows"),
        "log_loss": F.col("surprise") / F.col("n_rows"),
    }
    has_both_classes = F.col("n_pairs") > 0
    return sums.select(
        *keys,
        "n_rows",
        "n_positive",
        *[
            F.when(has_both_classes, metric).alias(name)
            for name, metric in metrics.items()
        ],
    )
