"""Approximate nearest neighbour search by cosine similarity over a sharded inverted multi-index.

Cells are concatenated and split into equal-sized shards, so a skewed cell spans several shards.
Each query probes cells (see ``multi_index``) and is routed to the shards that contain them, where
their entries are reranked using the original vectors. Each shard returns only its top k per query.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raceform.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    ensure_array,
)
from raceform.llm.batches import share
from raceform.llm.multi_index import Codebooks
from raceform.llm.tables import bounded_sample
from raceform.operators.keyed import keep_first, top_n_per_key
from raceform.session import shuffle_partitions
from raceform.sources.formats import empty_table
from raceform.sources.scratch import materialize

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_RECALL_TRIALS = 400


@dataclass(frozen=True)
class SearchConfig:
    """Settings for building and searching the index.

    Each codebook has up to ``max_centroids`` centroids and is fitted on a random sample of at most
    ``sample_values`` vector components. A brute-force search of that sample determines how many
    cells a query must probe to reach the target ``recall`` for its ``k`` nearest neighbours. Every
    row is indexed. Each task reranks about ``shard_rows`` entries for about ``block_queries``
    queries at a time; neither setting affects the result.
    """

    k: int = 5
    recall: float = 0.98
    max_centroids: int = 512
    sample_values: int = 1 << 21
    shard_rows: int = 4096
    block_queries: int = 4096

    def __post_init__(self):
        if self.k < 1 or not 0 < self.recall <= 1:
            raise ValueError("k must be positive and the recall in (0, 1]")


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Both inputs have ``vec_id`` and ``embedding`` columns. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and the cosine similarity ``score``. A query never matches its own ID, and matches all
    other rows if there are fewer than ``k``. Scores are exact to double precision, with ties broken
    by ascending ID.

    Rows are dropped if the ID is null, or if the vector is null, is all zeros, contains a null or
    non-finite value, or does not have the most common dimension. Duplicate IDs are resolved by
    keeping the smallest vector. The result is empty if either input is empty.
    """
    spark = vectors.sparkSession
    vectors = materialize(_filter_valid_vectors(vectors))
    dimension_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    most_common = dimension_counts.orderBy(F.desc("count"), "length").first()
    if most_common is None:
        return empty_table(spark, _RESULT_SCHEMA)
    dimension, n_vectors = most_common
    vectors = vectors.filter(F.size("vector") == dimension)
    queries = materialize(
        _filter_valid_vectors(queries).filter(F.size("vector") == dimension)
    )

    sample_df = bounded_sample(
        vectors, "vec_id", max(config.sample_values // dimension, 1)
    )
    sample = _normalize_vectors(sample_df.toArrow()["vector"])
    codebooks = Codebooks.fit(
        sample, min(config.max_centroids, math.isqrt(n_vectors // 4) + 1)
    )
    n_probes = codebooks.cells_for_recall(
        sample, _RECALL_TRIALS, config.k, config.recall
    )
    entries = materialize(vectors.withColumn("cell", _cell_column(codebooks)))
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(codebooks.n_cells, np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    shard_map = share(spark, _ShardMap(codebooks, cell_sizes, n_probes, config))

    def assign_shards(cells: pa.Array, salts: pa.Array) -> pa.Array:
        return pa.array(shard_map.value.shard_of(cells.to_numpy(), salts.to_numpy()))

    n_blocks = queries.count() // config.block_queries + 1
    n_partitions = shuffle_partitions(spark)
    probes = (
        queries.repartition(n_partitions, "vec_id")
        .mapInArrow(
            lambda batches: shard_map.value.visits(batches),
            "vec_id long, vector array<double>, shard long, cells array<long>",
        )
        .withColumn("block", F.pmod(F.hash("vec_id"), F.lit(n_blocks)))
    )
    sharded_entries = entries.withColumn(
        "shard", F.arrow_udf(assign_shards, "long")("cell", F.xxhash64("vec_id"))
    ).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    # These partitions are small but CPU-heavy, so adaptive query execution must not coalesce them.
    keys = ("shard", "block")
    probe_groups, entry_groups = (
        df.repartition(n_partitions, *keys).groupBy(*keys)
        for df in (probes, sharded_entries)
    )
    candidates = probe_groups.cogroup(entry_groups).applyInArrow(
        lambda probe_table, entry_table: _rerank(probe_table, entry_table, config.k),
        "query_id long, vec_id long, score double",
    )
    top_k = top_n_per_key(
        candidates, ["query_id"], [F.desc("score"), F.asc("vec_id")], config.k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.isnotnull("vec_id") & is_finite & F.exists("vector", lambda value: value != 0)
    )
    return keep_first(df.filter(is_valid), ["vec_id"], ["vector"])


def _scale_vectors(
    vectors: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vector matrix and its row L2 norms, scaled by powers of two to avoid overflow."""
    matrix = ensure_array(vectors).flatten().to_numpy().reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.sqrt((matrix * matrix).sum(axis=1))


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix, norms = _scale_vectors(vectors)
    return matrix / norms[:, None]


def _cell_column(codebooks: Codebooks) -> Column:
    def assign_cells(vectors: pa.Array) -> pa.Array:
        return pa.array(codebooks.cells_of(_normalize_vectors(vectors)))

    return F.arrow_udf(assign_cells, "long")("vector")


class _ShardMap:
    """Mapping from cells to shards. Its size is bounded by the square of the centroid count."""

    def __init__(
        self,
        codebooks: Codebooks,
        cell_sizes: np.ndarray,
        n_probes: int,
        config: SearchConfig,
    ):
        self.codebooks = codebooks
        self.depth = n_probes
        self.search = config
        self.sizes = cell_sizes
        self.starts = lengths_to_offsets(cell_sizes)

    def shard_of(self, cells: np.ndarray, positions: np.ndarray | int) -> np.ndarray:
        """Return the shard for a position in each cell, modulo its size (0 is first, -1 last)."""
        return (
            self.starts[cells] + positions % self.sizes[cells]
        ) // self.search.shard_rows

    def visits(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one row per query and probed shard, listing the cells to rerank in that shard."""
        sizes = self.sizes.tolist()
        for batch in batches:
            for row, unit_vector in enumerate(_normalize_vectors(batch["vector"])):
                cells = np.sort(
                    self.codebooks.probe(
                        unit_vector, sizes, self.depth, self.search.k + 1
                    )
                )
                first_shards = self.shard_of(cells, 0)
                n_shards = self.shard_of(cells, -1) - first_shards + 1
                shards = concat_ranges(first_shards, n_shards)
                run_starts = find_run_starts(shards)
                probe_cells = to_list_array(
                    np.r_[run_starts, len(shards)], np.repeat(cells, n_shards)
                )
                query = batch.take(np.full(len(run_starts), row))
                yield query.append_column("shard", shards[run_starts]).append_column(
                    "cells", probe_cells
                )


def _rerank(probes: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` entries by cosine similarity from the cells that each query probes."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if probes.num_rows and entries.num_rows:
        entries = entries.sort_by("vec_id")
        ids = entries["vec_id"].to_numpy()
        cells = entries["cell"].to_numpy()
        matrix, norms = _scale_vectors(entries["vector"])
        queries = zip(
            probes["vec_id"].to_numpy(),
            probes["cells"],
            *_scale_vectors(probes["vector"])
        )
        for query_id, probe_cells, query, query_norm in queries:
            rows = np.flatnonzero(
                np.isin(cells, probe_cells.values.to_numpy()) & (ids != query_id)
            )
            # Unlike matmul, einsum rounds identical vectors the same way at any row position.
            scores = np.einsum("ij,j->i", matrix[rows], query) / (
                norms[rows] * query_norm
            )
            top_k = np.argsort(-scores, kind="stable")[:k]
            results.append(
                (np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k])
            )
    return pa.table(
        [np.concatenate(chunks) for chunks in zip(*results)],
        ["query_id", "vec_id", "score"],
    )
