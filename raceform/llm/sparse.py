"""Hashed sparse text features and bounded sampling of classifier training data."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raceform.llm.arrays import (
    to_binary_array,
    to_struct_array,
    unpack_binary_array,
    offsets_to_parent_indices,
    find_run_starts,
)
from raceform.llm.batches import make_text_udf
from raceform.llm.tables import bounded_sample, text_column
from raceform.operators.keyed import keep_first
from raceform.sources.scratch import materialize, scratch_scope

FEATURE_BITS = 20
N_FEATURES = 1 << FEATURE_BITS


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix with ``N_FEATURES`` columns, where ``offsets`` holds the row pointers."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, hashes: np.ndarray, row_indices: np.ndarray, n_rows: int
    ) -> "SparseRows":
        """Build a feature count matrix from the 64-bit hash and row index of each occurrence."""
        flat_indices = row_indices << FEATURE_BITS | (
            hashes >> np.uint64(64 - FEATURE_BITS)
        ).view(np.int64)
        flat_indices.sort()
        run_starts = find_run_starts(flat_indices)
        offsets = np.searchsorted(
            flat_indices[run_starts], np.arange(n_rows + 1) << FEATURE_BITS
        )
        return cls(
            offsets,
            flat_indices[run_starts] % N_FEATURES,
            np.diff(np.r_[run_starts, len(flat_indices)]),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            offsets_to_parent_indices(self.offsets), entry_values, len(self)
        ).astype(np.float64)

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        return np.repeat(row_values, np.diff(self.offsets))

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return self.row_sums(weights[self.columns] * self.values)


@dataclass(frozen=True)
class SampleConfig:
    """Training sample limits: ``rows`` untruncated texts and ``entries`` total nonzero features."""

    rows: int = 20_000
    entries: int = 4_000_000


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def sample_training_rows(
    docs: DataFrame,
    labels: DataFrame,
    featurize: Callable[[pa.Array], SparseRows],
    sample_config: SampleConfig,
) -> tuple[SparseRows, np.ndarray]:
    """Return features and labels for a sample of the documents in ``labels(doc_id, label)``.

    Selection and order are pseudorandom and depend only on the ids. Null ids and labels are
    ignored. Rows are deduplicated by id, keeping the highest label and the text that sorts first.
    """

    def serialize_features(texts: pa.Array) -> pa.Array:
        features = featurize(texts)
        return to_struct_array(
            n_entries=np.diff(features.offsets),
            columns=to_binary_array(
                features.offsets, features.columns.astype(np.int32)
            ),
            values=to_binary_array(
                features.offsets, features.values.astype(np.float32)
            ),
        )

    doc_labels = labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    doc_labels = doc_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    features_udf = make_text_udf(
        serialize_features, "struct<n_entries: long, columns: binary, values: binary>"
    )
    with scratch_scope(docs.sparkSession):
        sampled_labels = F.broadcast(
            bounded_sample(materialize(doc_labels), "doc_id", sample_config.rows)
        )
        sampled_docs = docs.select("doc_id", text_column()).join(
            sampled_labels, "doc_id"
        )
        features_df = keep_first(sampled_docs, ["doc_id"], ["text"]).withColumn(
            "of", features_udf("text")
        )
        features_df = materialize(features_df.select("lot", "label", "of.*"))
        row_sizes = features_df.select("lot", "n_entries").toArrow().sort_by("lot")
        row_limit = np.searchsorted(
            np.cumsum(row_sizes["n_entries"]), sample_config.entries, "right"
        )
        if row_limit < row_sizes.num_rows:
            features_df = features_df.filter(
                F.col("lot") < row_sizes["lot"][row_limit].as_py()
            )
        table = features_df.toArrow().sort_by("lot")
    offsets, columns = unpack_binary_array(table["columns"], np.int32)
    values = unpack_binary_array(table["values"], np.float32)[1]
    return SparseRows(offsets, columns, values), table["label"].to_numpy()
