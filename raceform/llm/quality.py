"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
Each feature has its own learning rate, and its weight stays exactly zero until the magnitude of its
accumulated gradient exceeds the L1 penalty.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raceform.llm.arrays import mix64, offsets_to_parent_indices
from raceform.llm.batches import share, make_text_udf
from raceform.llm.sparse import (
    N_FEATURES,
    SampleConfig,
    SparseRows,
    sigmoid,
    sample_training_rows,
)
from raceform.llm.tables import text_column
from raceform.llm.words import Words, byte_classes, ngram_hashes

_WORDS_AND_SYMBOLS = byte_classes(rb"[0-9a-z\x80-\xFF]", rb"[^\x20\x09-\x0D]")
_DITTO, _OPENING = mix64(np.array([1, 2], np.uint64))


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL settings. The per-feature learning rate is ``alpha / (beta + sqrt(sum(grad**2)))``."""

    alpha: float = 8.0
    beta: float = 0.5
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 4


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    intercept: float

    def chances(self, features: SparseRows) -> np.ndarray:
        return sigmoid(features.dot(self.weights) + self.intercept)


def ngram_features(texts: pa.Array) -> SparseRows:
    """Return square roots of relative unigram and bigram frequencies, so rows have unit L2 norm.

    A run of symbols counts as a word. A word that repeats the previous one is replaced by a repeat
    token, so consecutive repetition maps to one feature regardless of the word. Every text also gets
    one start token, whose relative frequency encodes the text's length.
    """
    words = Words.of(texts, _WORDS_AND_SYMBOLS)
    hashes, text_indices, (_, bigram_starts) = (
        words.hashes(),
        offsets_to_parent_indices(words.offsets),
        words.window_starts(2),
    )
    hashes[bigram_starts[hashes[bigram_starts] == hashes[bigram_starts + 1]] + 1] = (
        _DITTO
    )
    ngrams = np.r_[
        hashes, ngram_hashes(hashes, 2)[bigram_starts], np.full(len(texts), _OPENING)
    ]
    row_indices = np.r_[
        text_indices, text_indices[bigram_starts], np.arange(len(texts))
    ]
    counts = SparseRows.counting(ngrams, row_indices, len(texts))
    totals = counts.per_entry(counts.row_sums(counts.values))
    return replace(counts, values=np.sqrt(counts.values / totals))


def fit_ftrl(
    features: SparseRows, labels: np.ndarray, config: FtrlConfig = FtrlConfig()
) -> QualityModel:
    """Fit the model online, one row at a time, treating the intercept as a constant feature."""
    linear_accum = np.zeros(N_FEATURES + 1)
    squared_accum = np.zeros(N_FEATURES + 1)

    def compute_weights(linear: np.ndarray, squared: np.ndarray) -> np.ndarray:
        thresholded = np.sign(linear) * np.maximum(np.abs(linear) - config.l1, 0)
        return -thresholded / (
            (config.beta + np.sqrt(squared)) / config.alpha + config.l2
        )

    for _ in range(config.epochs):
        for start, end, label in zip(
            features.offsets[:-1], features.offsets[1:], labels
        ):
            columns = np.append(features.columns[start:end], N_FEATURES)
            values = np.append(features.values[start:end], 1.0)
            linear, squared = linear_accum[columns], squared_accum[columns]
            weights = compute_weights(linear, squared)
            gradient = (sigmoid(weights @ values) - label) * values
            squared_accum[columns] = new_squared = squared + gradient**2
            sigma = (np.sqrt(new_squared) - np.sqrt(squared)) / config.alpha
            linear_accum[columns] = linear + gradient - sigma * weights
    weights = compute_weights(linear_accum, squared_accum)
    return QualityModel(weights[:-1].astype(np.float32), float(weights[-1]))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    ftrl_config: FtrlConfig = FtrlConfig(),
    sample_config: SampleConfig = SampleConfig(),
) -> QualityModel:
    """Train on a bounded sample of ``docs(doc_id, text)`` with ``labels(doc_id, quality)``.

    Any label above zero means high quality. Null IDs and labels are ignored, and duplicate IDs count
    once, using the highest label. With no labelled documents, the model predicts 0.5 for every text.
    """
    binary_labels = labels.select(
        "doc_id", (F.col("quality").cast("double") > 0).cast("int").alias("label")
    )
    return fit_ftrl(
        *sample_training_rows(docs, binary_labels, ngram_features, sample_config),
        ftrl_config
    )


def predict_quality(docs: DataFrame, model: QualityModel) -> Column:
    """Return a column with the probability that each full ``text`` in ``docs`` is high quality.

    A null or empty text is scored as a text with no words. Rows are scored independently, without a
    shuffle.
    """
    shared_model = share(docs.sparkSession, model)
    score_udf = make_text_udf(
        lambda texts: pa.array(shared_model.value.chances(ngram_features(texts))),
        "double",
    )
    return score_udf(text_column())
