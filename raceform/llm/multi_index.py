"""Inverted multi-index (Babenko and Lempitsky, 2012) for unit vectors.

Each vector is split into two subvectors that are quantised separately, and the resulting centroid
pair identifies its cell. The distance from a query to a cell is the sum of the two subvector
distances, so a heap can traverse cells nearest first without enumerating them all.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 12


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first and second subvectors."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, n_centroids: int) -> "Codebooks":
        """Fit a k-means codebook for each subvector. ``vectors`` must be in random order."""
        return cls(
            *(
                _fit_kmeans(subvectors, n_centroids)
                for subvectors in _split_subvectors(vectors)
            )
        )

    @property
    def n_cells(self) -> int:
        return len(self.first) * len(self.second)

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, second = _split_subvectors(vectors)
        return _distances(first, self.first), _distances(second, self.second)

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        first_dists, second_dists = self.distances(vectors)
        return first_dists.argmin(axis=1) * len(self.second) + second_dists.argmin(
            axis=1
        )

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell ids in order of increasing distance from ``query``.

        With both centroid lists sorted by distance, a pair is never closer than its predecessor:
        the pair to its left or, in the first column, the one above. Each pair is pushed onto the
        heap when its predecessor is popped.
        """
        first_dists, second_dists = (dists[0] for dists in self.distances(query[None]))
        rows = np.argsort(first_dists)
        columns = np.argsort(second_dists)
        row_dists = first_dists[rows].tolist()
        column_dists = second_dists[columns].tolist()
        row_offsets = (rows * len(columns)).tolist()
        column_offsets = columns.tolist()
        heap = [(row_dists[0] + column_dists[0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            yield row_offsets[row] + column_offsets[column]
            if column + 1 < len(column_dists):
                heapq.heappush(
                    heap, (row_dists[row] + column_dists[column + 1], row, column + 1)
                )
            if column == 0 and row + 1 < len(row_dists):
                heapq.heappush(heap, (row_dists[row + 1] + column_dists[0], row + 1, 0))

    def probe(
        self, query: np.ndarray, cell_sizes: list[int], n_cells: int, n_entries: int
    ) -> list[int]:
        """Return non-empty cells among the nearest ``n_cells``, extended to cover ``n_entries``."""
        selected_cells = []
        for n_visited, cell in enumerate(self.walk(query)):
            if n_visited >= n_cells and n_entries <= 0:
                break
            if cell_sizes[cell]:
                selected_cells.append(cell)
                n_entries -= cell_sizes[cell]
        return selected_cells

    def cells_for_recall(
        self, vectors: np.ndarray, n_queries: int, k: int, recall: float
    ) -> int:
        """Estimate how many cells to probe for ``recall`` using the first ``n_queries`` vectors."""
        cells = self.cells_of(vectors)
        k = min(k, len(vectors) - 1)
        depths = []
        for query_idx, first_dists, second_dists in zip(
            range(n_queries), *self.distances(vectors[:n_queries])
        ):
            similarities = vectors @ vectors[query_idx]
            similarities[query_idx] = -np.inf
            cell_dists = np.add.outer(first_dists, second_dists).ravel()
            neighbours = np.argpartition(-similarities, k)[:k]
            depths.extend(
                (cell_dists <= cell_dists[cells[neighbours], None]).sum(axis=1)
            )
        return (
            int(np.quantile(depths, recall, method="higher"))
            if depths
            else self.n_cells
        )


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _fit_kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    _, unique_indices = np.unique(points.sum(axis=1), return_index=True)
    centroids = points[np.sort(unique_indices)[:n_centroids]].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
