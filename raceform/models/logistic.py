"""L2-regularized logistic regression that fits many models in a few shared passes over a table.

With a dozen features the Hessian is tiny, so Newton's method converges in three or four passes.
MLlib's quasi-Newton solver needs about seventy per model on these correlated, unscaled features.
Each task computes partial sums over its partition, which Spark then aggregates.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raceform.errors import ModelInputError
from raceform.models import newton
from raceform.models.newton import ModelSpec, fit_group, compute_partition_sums
from raceform.models.predictors import Constant, Logistic
from raceform.operators.joins import join_on
from raceform.operators.ordered import max_group_rows_per_task
from raceform.sources.scratch import materialize, materialize_steps

# About 30 MB of training data with a dozen features.
WORKER_ROWS = 250_000

_OPTIMIZER_STATE_SCHEMA = (
    "key long, n_chunks long, trial array<double>, accepted array<double>, objective double, "
    "done boolean"
)


def fit_logistic(
    df: DataFrame, specs: Sequence[ModelSpec]
) -> list[Logistic | Constant]:
    """Fit one model per spec. Single-class data yields a constant predictor of that label."""
    required_cols = {
        c
        for spec in specs
        for c in (spec.label, *spec.medians, *(spec.within or ())[:1])
    }
    df = df.select(*sorted(required_cols))
    initial_sums = _aggregate_sums(
        df, {i: (spec, None) for i, spec in enumerate(specs)}
    )
    optimizers, constants = {}, {}
    for i, sums in initial_sums.items():
        n_rows, n_positive = sums[:2]
        if 0 < n_positive < n_rows:
            optimizers[i] = newton.Descent.opened(sums)
        else:
            constants[i] = float(n_positive > 0)
    for _ in range(newton.MAX_STEPS):
        trials = {
            i: (specs[i], opt.trial) for i, opt in optimizers.items() if not opt.done
        }
        if not trials:
            break
        for i, sums in _aggregate_sums(df, trials).items():
            optimizers[i].observe(sums)
    return [
        (
            Logistic(optimizers[i].trial.tolist())
            if i in optimizers
            else Constant.for_one_class(spec.label, constants.get(i, 0.0))
        )
        for i, spec in enumerate(specs)
    ]


def _aggregate_sums(
    df: DataFrame, trials: Mapping[int, tuple[ModelSpec, np.ndarray | None]]
) -> dict[int, np.ndarray]:
    if not trials:
        return {}
    partial_sums_df = df.mapInArrow(
        lambda batches: compute_partition_sums(trials, batches),
        "problem long, place long, sum double",
    )
    sums_by_model: dict[int, list[float]] = {}
    for model_id, _, total in sorted(
        partial_sums_df.groupBy("problem", "place").sum("sum").collect()
    ):
        if not np.isfinite(total):
            raise ModelInputError("model inputs must be finite numbers")
        sums_by_model.setdefault(model_id, []).append(total)
    return {model_id: np.array(sums) for model_id, sums in sums_by_model.items()}


def fit_logistic_by_group(
    df: DataFrame, group_col: str, label_col: str, features: Sequence[str]
) -> DataFrame:
    """Fit one model per ``long`` group key and return a table of ``constant`` and ``weights``.

    Nulls are treated as 0, so a feature that is all null in a group gets zero weight. No worker
    holds more than about ``WORKER_ROWS`` rows: groups within that limit are fitted in memory, and
    larger ones from per-chunk sums. Both paths converge to the same optimum.
    """
    spark = df.sparkSession
    spec = ModelSpec(label_col, dict.fromkeys(features, 0.0))
    df = df.select(F.col(group_col).alias("key"), label_col, *features)
    constant = F.when(
        F.min(label_col) == F.max(label_col), F.min(label_col).cast("double")
    )
    groups_df = df.groupBy("key").agg(
        F.count("*").alias("n"), constant.alias("constant")
    )
    groups_df = materialize(groups_df)
    chunk_size = min(
        WORKER_ROWS,
        max_group_rows_per_task(spark, groups_df.agg(F.sum("n")).first()[0] or 0),
    )
    n_chunks = F.ceil(F.col("n") / chunk_size)
    trainable_df = groups_df.filter(F.isnull("constant"))
    weights_df = (
        join_on(
            df, trainable_df.filter(n_chunks == 1).select("key"), ["key"], "left_semi"
        )
        .groupBy("key")
        .applyInArrow(
            lambda group: fit_group(spec, group), "key long, weights array<double>"
        )
    )
    large_groups_df = trainable_df.filter(n_chunks > 1).select(
        "key", n_chunks.alias("n_chunks")
    )
    if not large_groups_df.isEmpty():
        weights_df = weights_df.union(
            materialize_steps(spark, lambda: _fit_in_chunks(df, large_groups_df, spec))
        )
    models_df = groups_df.select("key", "constant").join(weights_df, "key", "left")
    return models_df.withColumnRenamed("key", group_col)


def _fit_in_chunks(df: DataFrame, groups_df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Run Newton's method on any number of large groups, keeping optimizer state in a DataFrame."""
    chunk_keys = ("key", "chunk")
    chunked_df = materialize(
        join_on(df, groups_df, ["key"], "inner")
        .withColumn(
            "chunk", F.pmod(F.xxhash64(F.monotonically_increasing_id()), "n_chunks")
        )
        .drop("n_chunks")
    )
    state_df = groups_df.withColumns(
        {"trial": F.lit(None).cast("array<double>"), "done": F.lit(False)}
    )
    for _ in range(newton.MAX_STEPS):
        active_df = state_df.filter(~F.col("done"))
        if active_df.isEmpty():
            break
        trials_df = active_df.withColumn(
            "chunk", F.explode(F.sequence(F.lit(0), F.col("n_chunks") - 1))
        )
        sums_df = (
            chunked_df.groupBy(*chunk_keys)
            .cogroup(trials_df.groupBy(*chunk_keys))
            .applyInArrow(
                lambda chunk, trial: newton.compute_chunk_sums(spec, chunk, trial),
                "key long, place long, sum double",
            )
            .groupBy("key", "place")
            .agg(F.sum("sum").alias("sum"))
            .groupBy("key")
            .agg(
                F.sort_array(F.collect_list(F.struct("place", "sum")))["sum"].alias(
                    "sums"
                )
            )
        )
        next_state_df = state_df.join(sums_df, "key", "left").mapInArrow(
            newton.step_groups, _OPTIMIZER_STATE_SCHEMA
        )
        state_df = materialize(next_state_df)
    return state_df.select("key", F.col("trial").alias("weights"))
