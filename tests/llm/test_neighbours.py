import math

import numpy as np
import pyarrow as pa
import pytest

from raceform.llm import jobs
from raceform.llm.multi_index import Codebooks
from raceform.llm.neighbours import SearchConfig, find_nearest_neighbours
from tests.llm.brute_force import nearest
from tests.llm.support import make_table
from tests.support import read_input, sample_dir, values


def make_embeddings(spark, rows):
    return make_table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def test_heap_traversal_visits_all_cells_in_distance_order():
    points = np.random.default_rng(1).normal(size=(300, 7))
    codebooks = Codebooks.fit(points, 9)
    distances = np.add.outer(
        *(subspace[0] for subspace in codebooks.distances(points[:1]))
    ).ravel()
    visited = list(codebooks.walk(points[0]))
    assert (
        visited == np.argsort(distances).tolist()
        and visited[0] == codebooks.cells_of(points)[0]
    )


def test_recall_against_brute_force_on_sample_data(spark):
    data_dir = sample_dir("sf0.1")
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_input(data_dir, "embeddings")
    }
    expected = {
        (q, n): score
        for q, _, n, score in nearest(vectors, [n for n in vectors if n % 50 == 0], 5)
    }
    actual = {
        (q, n): score
        for q, _, n, score in jobs.search_embeddings(spark, data_dir).collect()
    }
    assert len(actual) == len(expected) and len(actual.keys() & expected) >= 0.93 * len(
        expected
    )
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-14)
        for pair in actual.keys() & expected
    )


def test_skewed_cell_is_sharded_and_ties_break_by_lowest_id(spark):
    points = np.random.default_rng(2).normal(size=(300, 6))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    embeddings_df = make_embeddings(spark, vectors.items())
    config = SearchConfig(recall=1.0, shard_rows=16, block_queries=4)
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id < 12"), config
    )
    expected = [row[:3] for row in nearest(vectors, range(12), 5)]
    assert values(neighbours_df, "query_id", "rank", "vec_id") == expected


def test_invalid_vectors_are_ignored(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (1, [2.0, 5.0]),
        (2, [1e300, 1e300]),
        (3, [-1e-300, 0.0]),
    ]
    embeddings_df = make_embeddings(
        spark, [*rows, (None, [1.0, 0.0]), *enumerate(invalid, 10)]
    )
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id = 1 OR vec_id > 9")
    )
    assert values(neighbours_df, *neighbours_df.columns) == [
        (1, 1, 2, pytest.approx(0.5**0.5)),
        (1, 2, 3, -1.0),
    ]


@pytest.mark.parametrize(
    "rows, asked",
    [([], [(1, [1.0])]), ([(1, [1.0])], [(1, [1.0])]), ([(1, [1.0]), (2, [2.0])], [])],
)
def test_result_is_empty_without_candidates_or_queries(spark, rows, asked):
    assert (
        find_nearest_neighbours(
            make_embeddings(spark, rows), make_embeddings(spark, asked)
        ).collect()
        == []
    )
