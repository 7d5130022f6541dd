"""Feature attribution for model predictions."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raceform.models.predictors import Models, Trees


def compute_feature_effects(
    models: Models, prediction_col: str, df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per record and feature, with the feature's ``effect`` on the prediction.

    The effect is the prediction minus the prediction with only that feature set to its training
    median. This is model-agnostic. Null values are imputed with the median, so their effect is 0.
    """
    predictor = models.predictors[prediction_col]
    model = replace(models, predictors={prediction_col: predictor})
    feature_map = F.map_from_arrays(
        F.lit(list(model.medians)), F.array(*model.medians).cast("array<double>")
    )
    if isinstance(predictor, Trees):
        # Score all ablations of a row at once, skipping those that leave its features unchanged.
        sums = F.col("_sums")
        prediction = predictor.from_sum(sums[0])
        ablated = predictor.from_sum(sums[F.col("_n") + 1])
        entry_cols = ("input_name", "input_value")
        return (
            df.withColumn("_sums", predictor.blanked_sums(model.medians))
            .select(
                *keep_cols, sums, F.posexplode(feature_map).alias("_n", *entry_cols)
            )
            .select(
                *keep_cols,
                prediction.alias(prediction_col),
                *entry_cols,
                (prediction - ablated).alias("effect"),
            )
        )
    exploded_df = (
        model.score(df.select(*keep_cols, *model.medians))
        .withColumnRenamed(prediction_col, "_as_forecast")
        .select("*", F.explode(feature_map).alias("input_name", "input_value"))
    )
    ablated = {
        name: F.when(F.col("input_name") != name, F.col(name)) for name in model.medians
    }
    return model.score(exploded_df.withColumns(ablated)).select(
        *keep_cols,
        F.col("_as_forecast").alias(prediction_col),
        "input_name",
        "input_value",
        (F.col("_as_forecast") - F.col(prediction_col)).alias("effect"),
    )


def with_overall_effects(effects_df: DataFrame) -> DataFrame:
    """Add each feature's mean absolute effect and share of the total. Scans the input twice."""
    importance = F.col("mean_abs_effect")
    overall_df = effects_df.groupBy("input_name").agg(
        F.avg(F.abs("effect")).alias("mean_abs_effect")
    )
    total = overall_df.agg(F.sum(importance)).scalar()
    # Safe to broadcast: one row per feature.
    shares_df = F.broadcast(
        overall_df.withColumn("overall_share", F.try_divide(importance, total))
    )
    return effects_df.join(shares_df, "input_name").select(
        *effects_df.columns, importance, "overall_share"
    )
