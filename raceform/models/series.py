"""Per-series top-10 models.

The number of series is unbounded, so models are kept in a DataFrame and fitted and scored via joins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raceform.models.inputs import RESULT_INPUTS
from raceform.models.logistic import fit_logistic_by_group
from raceform.models.predictors import logistic_probability
from raceform.operators.joins import join_on
from raceform.operators.ordered import Slices
from raceform.operators.split import ordered_split
from raceform.operators.statistics import exact_medians
from raceform.schemas import CANONICAL_ORDER
from raceform.sources.scratch import materialize


def split_by_series(labelled_df: DataFrame) -> DataFrame:
    """Split each series chronologically into train and test rows."""
    return ordered_split(
        labelled_df, Slices.of(labelled_df, ["series_id"], CANONICAL_ORDER)
    )


def _impute_by_series(features: Sequence[str]) -> dict[str, Column]:
    """Impute nulls with the series median. Features with no median in a series are set to 0."""
    medians = F.col("medians")
    return {
        name: F.when(medians[i].isNull(), 0.0).otherwise(F.coalesce(name, medians[i]))
        for i, name in enumerate(features)
    }


def fit_series_models(
    train_df: DataFrame, features: Sequence[str] = RESULT_INPUTS
) -> DataFrame:
    """Fit one model per series: ``inputs``, their ``medians``, and a ``constant`` or ``weights``."""
    medians_df = exact_medians(train_df, features, ["series_id"])
    medians_df = materialize(
        medians_df.select("series_id", F.array(*features).alias("medians"))
    )
    imputed_df = join_on(train_df, medians_df, ["series_id"], "left").withColumns(
        _impute_by_series(features)
    )
    models_df = fit_logistic_by_group(imputed_df, "series_id", "target_top10", features)
    return models_df.join(medians_df, "series_id", "left").withColumn(
        "inputs", F.lit(list(features))
    )


def score_by_series(
    models_df: DataFrame, df: DataFrame, features: Sequence[str] = RESULT_INPUTS
) -> DataFrame:
    """Add ``is_constant`` and ``prob_top10``, dropping rows whose series has no model."""
    probability = logistic_probability(
        F.col("weights"), [*_impute_by_series(features).values()]
    )
    return join_on(df, models_df, ["series_id"], "inner").select(
        *df.columns,
        F.col("constant").isNotNull().alias("is_constant"),
        F.coalesce("constant", probability).alias("prob_top10"),
    )
