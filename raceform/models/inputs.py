"""Train/test splitting, feature selection and median imputation."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raceform.errors import ModelInputError
from raceform.operators.joins import look_up
from raceform.operators.split import TrainingEnd
from raceform.operators.statistics import column_medians
from raceform.plans.features import FORM_FEATURES
from raceform.plans.head_to_head import SHARED_FLAGS
from raceform.schemas import CANONICAL_ORDER, RESULT_KEY

log = logging.getLogger(__name__)

# Features available from results alone, and features used by the race models.
RESULT_INPUTS = ("start_pos", *FORM_FEATURES)
RACE_INPUTS = ("start_pos", "qual_speed", *FORM_FEATURES)

# Training median of each usable feature, in the model's feature order.
Medians = Mapping[str, float]


def feature_columns(df: DataFrame, model_type: Literal["race", "h2h"]) -> list[str]:
    """Return the columns of a feature or pair table that the model type can use, in order."""
    if model_type == "race":
        return [c for c in df.columns if c.startswith("drv_") or c in RACE_INPUTS]
    return [c for c in df.columns if c.startswith("diff_") or c in SHARED_FLAGS]


def filter_labelled_rows(df: DataFrame, label_col: str = "target_finish") -> DataFrame:
    return df.filter(F.col(label_col).isNotNull())


@dataclass(frozen=True)
class TrainingRecord:
    """A model's train/test cutoff and the ``keys`` of its training rows."""

    end: TrainingEnd
    keys: DataFrame


@dataclass(frozen=True)
class Split:
    """A train/test split of labelled rows, with the earliest by ``order`` used for training."""

    rows: DataFrame
    order: Sequence[str]
    end: TrainingEnd
    trains: Column

    @classmethod
    def of(
        cls,
        df: DataFrame,
        label_col: str = "target_finish",
        order: Sequence[str] = CANONICAL_ORDER,
    ) -> "Split":
        """Split ``df``, which should be stored or materialized because it is scanned repeatedly."""
        labelled_df = filter_labelled_rows(df, label_col)
        cutoff = TrainingEnd.of(labelled_df, order)
        return cls(labelled_df, order, cutoff, cutoff.condition(labelled_df, order))

    @classmethod
    def as_trained(cls, df: DataFrame, metadata: TrainingRecord) -> "Split":
        """Split the current results into a model's training rows and unseen rows.

        Results can arrive late, so even a row from before the training cutoff may be unseen.
        """
        train_keys_df = (
            metadata.keys.select(*RESULT_KEY)
            .distinct()
            .withColumn("_trained", F.lit(True))
        )
        flagged_df = look_up(filter_labelled_rows(df), train_keys_df, RESULT_KEY)
        return cls(flagged_df, CANONICAL_ORDER, metadata.end, F.isnotnull("_trained"))

    def record(self) -> TrainingRecord:
        return TrainingRecord(self.end, self.train.select(*self.order))

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(self.trains)

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(~self.trains)

    @property
    def name(self) -> Column:
        return F.when(self.trains, "train").otherwise("test").alias("split_name")

    def learn_medians(self, features: Sequence[str]) -> Medians:
        """Return each usable feature's training median. Raise ``ModelInputError`` if none exist."""
        medians = filter_usable_features(
            column_medians(self.train, features, self.end.n_rows)
        )
        if medians:
            return medians
        if not self.end.n_rows:
            raise ModelInputError("training needs at least two labelled rows")
        raise ModelInputError("no input has a value in the training rows")


def filter_usable_features(medians: Mapping[str, float | None]) -> Medians:
    """Drop features with no median (no non-null training values) and log a warning."""
    unusable = [name for name, median in medians.items() if median is None]
    if unusable:
        log.warning(
            "inputs without any training value are left out: %s", ", ".join(unusable)
        )
    return {name: median for name, median in medians.items() if median is not None}


def imputed_columns(medians: Medians) -> dict[str, Column]:
    return {
        name: F.coalesce(F.col(name).cast("double"), F.lit(m))
        for name, m in medians.items()
    }


def median_impute(
    df: DataFrame, features: Sequence[str], medians: Medians
) -> DataFrame:
    """Impute usable features, null out the rest, and count imputations per row in ``n_filled``."""
    n_filled = sum((F.isnull(name).cast("int") for name in medians), F.lit(0))
    null_cols = {name: F.lit(None).cast("double") for name in features}
    return df.withColumns(
        {**null_cols, **imputed_columns(medians), "n_filled": n_filled}
    )
