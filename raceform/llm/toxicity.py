"""Toxicity classification with cumulative-link ordinal regression (McCullagh, 1980).

A single weight vector maps a text's sparse features to a latent severity, and ordered thresholds
divide that scale into grades: P(grade > k) = sigmoid(severity - threshold k). All grades therefore
train the same weights, and their probabilities are always consistent.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raceform.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from raceform.llm.batches import share, make_text_udf
from raceform.llm.sparse import (
    N_FEATURES,
    SampleConfig,
    SparseRows,
    sigmoid,
    sample_training_rows,
)
from raceform.llm.tables import text_column
from raceform.llm.words import ALPHANUMERIC, Words, span_hashes

_STEM_BYTES = 6
_LENGTH_DISCOUNT = 0.25
# Adam's decay rates (beta1, beta2) for the first and second moments of the gradient.
_MOMENTUM, _MEMORY = 0.9, 0.99


@dataclass(frozen=True)
class TrainingConfig:
    """Regularization strengths, number of gradient steps and initial learning rate."""

    l1: float = 0.05
    l2: float = 0.005
    steps: int = 150
    step_length: float = 0.5


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: ascending ``grades``, the ``thresholds`` between them and shared ``weights``."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def chances(self, features: SparseRows) -> np.ndarray:
        """Return the probability of each grade for each row."""
        cutpoints = np.r_[-np.inf, self.thresholds, np.inf]
        return np.diff(sigmoid(cutpoints - features.dot(self.weights)[:, None]), axis=1)


def word_features(texts: pa.Array) -> SparseRows:
    """Extract hashed word features, adding stems of long words to generalize across word forms.

    Counts are scaled sublinearly and only mildly length-normalized, so that surrounding benign
    text cannot mask abuse.
    """
    words = Words.of(texts, ALPHANUMERIC)
    row_indices = offsets_to_parent_indices(words.offsets)
    long_words = np.flatnonzero(words.ends - words.starts > _STEM_BYTES)
    stem_hashes = span_hashes(
        words.data, words.starts[long_words], np.full(len(long_words), _STEM_BYTES)
    )
    counts = SparseRows.counting(
        np.r_[words.hashes(), stem_hashes],
        np.r_[row_indices, row_indices[long_words]],
        len(texts),
    )
    length_norms = counts.per_entry(words.counts**_LENGTH_DISCOUNT)
    return replace(counts, values=np.sqrt(counts.values) / length_norms)


def fit_ordinal(
    features: SparseRows, labels: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> OrdinalModel:
    """Fit an ordinal model by maximizing the penalized likelihood with proximal Adam.

    Thresholds are parameterized as the first threshold followed by log gaps, which keeps them
    ordered. Features with higher ``_feature_relevance`` are regularized less.
    """
    grades, ranks = np.unique(labels.astype(np.float64), return_inverse=True)
    all_weights = np.zeros(N_FEATURES, np.float32)
    if len(grades) < 2:
        return OrdinalModel(
            grades if len(grades) else np.zeros(1), np.zeros(0), all_weights
        )
    relevance = _feature_relevance(features, ranks / ranks.max())
    selected = np.flatnonzero(relevance)
    entry_mask = relevance[features.columns] > 0
    columns = features.columns[entry_mask]
    scaled_values = features.values[entry_mask] * relevance[columns]
    features = SparseRows(
        lengths_to_offsets(entry_mask)[features.offsets],
        np.searchsorted(selected, columns),
        scaled_values,
    )

    cumulative_probs = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    initial_thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    params = np.r_[
        np.zeros(len(selected)),
        initial_thresholds[0],
        np.log(np.diff(initial_thresholds)),
    ]
    weights = params[: len(selected)]
    gaps = params[len(selected) :]
    first_moment = np.zeros(len(params))
    second_moment = np.zeros(len(params))
    for step in range(1, config.steps + 1):
        weight_grad, gap_grad = likelihood_gradient(features, ranks, weights, gaps)
        gradient = np.r_[weight_grad + config.l2 * weights, gap_grad]
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _MEMORY) * (gradient**2 - second_moment)
        learning_rate = config.step_length * (1 - (step - 1) / config.steps)
        step_sizes = learning_rate / (np.sqrt(second_moment / (1 - _MEMORY**step)) + 1)
        params -= step_sizes * first_moment / (1 - _MOMENTUM**step)
        weights -= np.clip(
            weights,
            *(sign * config.l1 * step_sizes[: len(selected)] for sign in (-1, 1))
        )
    all_weights[selected] = weights * relevance[selected]
    return OrdinalModel(grades, gaps_to_thresholds(gaps), all_weights)


def gaps_to_thresholds(gaps: np.ndarray) -> np.ndarray:
    return np.cumsum(np.r_[gaps[0], np.exp(gaps[1:])])


def likelihood_gradient(
    features: SparseRows, ranks: np.ndarray, weights: np.ndarray, gaps: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to weights and threshold gaps."""
    cutpoints = np.r_[-np.inf, gaps_to_thresholds(gaps), np.inf]
    severity = features.dot(weights)
    lower = cutpoints[ranks]
    upper = cutpoints[ranks + 1]
    prob_below = sigmoid(lower - severity)
    prob_above = sigmoid(severity - upper)
    width_term = -np.exp(lower - upper) / np.expm1(lower - upper)
    weight_grad = np.bincount(
        features.columns,
        features.per_entry(prob_above - prob_below) * features.values,
        len(weights),
    )
    lower_terms, upper_terms = (
        np.bincount(ranks, prob + width_term) for prob in (prob_below, prob_above)
    )
    threshold_grad = lower_terms[1:] - upper_terms[:-1]
    return (
        weight_grad,
        np.cumsum(threshold_grad[::-1])[::-1] * np.r_[1, np.exp(gaps[1:])],
    )


def _feature_relevance(features: SparseRows, severities: np.ndarray) -> np.ndarray:
    """Score how strongly each feature separates severe from mild rows, beyond sampling noise.

    The score is the absolute log-count ratio of Wang and Manning, "Baselines and Bigrams" (2012),
    minus two standard errors. It identifies discriminative words from only a few hundred labels.
    """
    priors = np.array([severities.mean(), 1 - severities.mean()])
    severe_counts, mild_counts = (
        np.bincount(features.columns, features.per_entry(row_weights), N_FEATURES)
        + prior
        for row_weights, prior in zip((severities, 1 - severities), priors)
    )
    log_ratio = np.log(severe_counts / mild_counts) - np.log(priors[0] / priors[1])
    return np.maximum(
        np.abs(log_ratio) - 2 * np.sqrt(1 / severe_counts + 1 / mild_counts), 0
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    training_config: TrainingConfig = TrainingConfig(),
    sample_config: SampleConfig = SampleConfig(),
) -> OrdinalModel:
    """Fit a model to ``labels(doc_id, grade)`` on a bounded sample of ``docs(doc_id, text)``.

    Grades are numeric. Null ids and grades are ignored, and labels are deduplicated by id, keeping
    the highest grade. With only one distinct grade, the model always predicts it; with none, it
    predicts grade 0.
    """
    numeric_labels = labels.select(
        "doc_id", F.col("grade").cast("double").alias("label")
    )
    return fit_ordinal(
        *sample_training_rows(docs, numeric_labels, word_features, sample_config),
        training_config
    )


def predict_toxicity(docs: DataFrame, model: OrdinalModel) -> Column:
    """Return a struct column of toxicity predictions for the full ``text`` of each row in ``docs``.

    The struct holds the per-grade probabilities (``chances``), the mean grade
    (``expected_severity``) and the median ``grade``, with ties going to the lower grade. A null or
    empty text has no features, so its prediction depends only on the thresholds. Rows are scored
    independently, without a shuffle.
    """
    shared_model = share(docs.sparkSession, model)

    def predict_batch(texts: pa.Array) -> pa.Array:
        grades = shared_model.value.grades
        probs = shared_model.value.chances(word_features(texts))
        return to_struct_array(
            expected_severity=probs @ grades,
            grade=grades[(np.cumsum(probs, axis=1) < 0.5).sum(axis=1)],
            chances=to_list_array(
                np.arange(len(texts) + 1) * len(grades), probs.ravel()
            ),
        )

    return_type = (
        "struct<expected_severity: double, grade: double, chances: array<double>>"
    )
    return make_text_udf(predict_batch, return_type)(text_column())
