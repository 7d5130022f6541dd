"""Batch scoring and persistence for fitted models."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Any, Literal

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raceform.errors import ModelInputError
from raceform.models.descent import FullTrees
from raceform.models.inputs import Medians, TrainingRecord, imputed_columns
from raceform.operators.split import TrainingEnd
from raceform.sources.files import Location
from raceform.sources.scratch import checkpoint_folder
from raceform.sources.snapshots import latest_version, new_version

log = logging.getLogger(__name__)

ModelFamily = Literal["baseline", "boosted"]

TREE_INPUTS_COLUMN = "_inputs"

_ENSEMBLES = {
    model.__name__: model
    for model in (
        RandomForestRegressionModel,
        GBTRegressionModel,
        GBTClassificationModel,
    )
}


def logistic_probability(
    weights: Sequence[float] | Column, features: Sequence[Column]
) -> Column:
    """Return a logistic model's predicted probability. The first weight is the intercept."""
    z = sum(
        (value * weights[i] for i, value in enumerate(features, start=1)),
        F.lit(weights[0]),
    )
    return 1 / (1 + F.exp(-z))


def tree_inputs(medians: Medians) -> list[Column]:
    """Return the imputed feature columns for tree models.

    Values are cast to single precision so that trees cannot split on floating-point noise caused
    by the summation order of window aggregates.
    """
    return [value.cast("float") for value in imputed_columns(medians).values()]


def tree_vector(medians: Medians) -> Column:
    return array_to_vector(F.array(*tree_inputs(medians)))


@dataclass(frozen=True)
class Constant:
    """Fallback predictor for a classifier whose training data has only one class."""

    value: float

    @classmethod
    def for_one_class(cls, label_col: str, value: float) -> "Constant":
        log.warning(
            "%s has one class in the training rows, so its chance is always %g",
            label_col,
            value,
        )
        return cls(float(value))

    def add_to(self, df: DataFrame, output_col: str, medians: Medians) -> DataFrame:
        return df.withColumn(output_col, F.lit(self.value))


@dataclass(frozen=True)
class Logistic:
    """A logistic regression model. ``weights`` holds the intercept, then one weight per feature."""

    weights: Sequence[float]

    def add_to(self, df: DataFrame, output_col: str, medians: Medians) -> DataFrame:
        return df.withColumn(
            output_col,
            logistic_probability(self.weights, [*imputed_columns(medians).values()]),
        )


@dataclass(frozen=True)
class Trees:
    """An MLlib random forest or boosted ensemble. Classifiers return the probability of class 1.

    Predictions match MLlib's, but are vectorized over batches of rows, which is many times faster.
    """

    ensemble: RandomForestRegressionModel | GBTRegressionModel | GBTClassificationModel
    loaded_from: Location | None = None

    def add_to(self, df: DataFrame, output_col: str, medians: Medians) -> DataFrame:
        trees = self._full_trees
        sums_udf = F.arrow_udf(lambda *features: trees.sums(features), "double")
        return df.withColumn(output_col, self.from_sum(sums_udf(*tree_inputs(medians))))

    def blanked_sums(self, medians: Medians) -> Column:
        """Return an array of the ensemble sum, then the sum with each feature set to its median."""
        trees = self._full_trees
        fill_values = np.array([*medians.values()], np.float32)
        sums_udf = F.arrow_udf(
            lambda *features: trees.blanked_sums(features, fill_values), "array<double>"
        )
        return sums_udf(*tree_inputs(medians))

    def from_sum(self, total: Column) -> Column:
        """Convert a weighted sum of tree outputs to a prediction."""
        if isinstance(self.ensemble, GBTClassificationModel):
            return 1 / (1 + F.exp(-2 * total))
        if isinstance(self.ensemble, RandomForestRegressionModel):
            return total / self.ensemble.getNumTrees
        return total

    @cached_property
    def _full_trees(self) -> FullTrees:
        """Read tree nodes from the saved model, the only way MLlib exposes them to Python."""
        if self.loaded_from and self.loaded_from.exists():
            return self._saved_trees(self.loaded_from)
        with checkpoint_folder(SparkSession.active()).folder_for_now("trees") as folder:
            self.save(folder / "model")
            return self._saved_trees(folder / "model")

    def _saved_trees(self, folder: Location) -> FullTrees:
        nodes_df = folder.spark.read.parquet(f"{folder}/data").select(
            F.col("treeID").alias("tree"),
            "nodeData.id",
            F.col("nodeData.leftChild").alias("left"),
            F.col("nodeData.rightChild").alias("right"),
            F.col("nodeData.split.featureIndex").alias("input"),
            F.zeroifnull(F.get("nodeData.split.leftCategoriesOrThreshold", 0)).alias(
                "border"
            ),
            F.col("nodeData.prediction").alias("value"),
        )
        return FullTrees.of(nodes_df.toArrow(), self.ensemble.treeWeights)

    def save(self, folder: Location) -> dict[str, Any]:
        """Save the ensemble and return the keyword arguments needed by ``load``."""
        self.ensemble.save(folder.uri)
        return {"ensemble": type(self.ensemble).__name__}

    @classmethod
    def load(cls, folder: Location, ensemble: str) -> "Trees":
        return cls(_ENSEMBLES[ensemble].load(folder.uri), folder)


Predictor = Constant | Logistic | Trees


@dataclass(frozen=True)
class Models:
    """Predictors that share a feature set, keyed by output column name."""

    family: ModelFamily
    medians: Medians
    predictors: Mapping[str, Predictor]
    training: TrainingRecord

    def score(self, df: DataFrame) -> DataFrame:
        """Add all prediction columns. Nulls are scored as the training median but remain null."""
        missing_cols = sorted(set(self.medians) - set(df.columns))
        if missing_cols:
            raise ModelInputError(
                f"the table lacks the model's inputs {', '.join(missing_cols)}"
            )
        for name, predictor in self.predictors.items():
            df = predictor.add_to(df, name, self.medians)
        return df

    def save(self, folder: Location, metrics: Mapping[str, Any]) -> None:
        """Save a new version: ``model.json``, ``metrics.json``, the trees and training keys."""
        with new_version(folder) as version:
            self.training.keys.write.parquet(f"{version.folder}/training_keys")
            predictor_params = {}
            for name, predictor in self.predictors.items():
                if isinstance(predictor, Trees):
                    predictor_params[name] = predictor.save(version.folder / name)
                else:
                    predictor_params[name] = asdict(predictor)
            (version.folder / "metrics.json").write_json(metrics)
            (version.folder / "model.json").write_json(
                {
                    "family": self.family,
                    "inputs": list(self.medians),
                    "medians": list(self.medians.values()),
                    "predictors": predictor_params,
                    "split": asdict(self.training.end),
                }
            )

    @classmethod
    def load(cls, folder: Location) -> "Models | None":
        """Load the latest saved version from ``folder``, or return None if there is none."""
        version = latest_version(folder)
        if version is None:
            return None
        metadata = (version.folder / "model.json").read_json()
        predictors: dict[str, Predictor] = {}
        for name, params in metadata["predictors"].items():
            if "ensemble" in params:
                predictors[name] = Trees.load(version.folder / name, **params)
            else:
                predictors[name] = (
                    Logistic(**params) if "weights" in params else Constant(**params)
                )
        keys_df = folder.spark.read.parquet(f"{version.folder}/training_keys")
        training = TrainingRecord(TrainingEnd(**metadata["split"]), keys_df)
        medians = dict(zip(metadata["inputs"], metadata["medians"]))
        return cls(metadata["family"], medians, predictors, training)
