"""Cell assignment and query traversal order for an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantized with its own codebook, and the pair of centroids identifies the vector's cell. The
similarity metric is the inner product, so a query's distance to a centroid is the negative inner product, and its
distance to a cell is the sum of the two centroid distances.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 10


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the two vector halves. Cell ``i * len(second) + j`` pairs ``first[i]`` with ``second[j]``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, n_centroids: int) -> "Codebooks":
        return cls(
            *(
                _fit_kmeans(subvectors, n_centroids)
                for subvectors in np.hsplit(vectors, 2)
            )
        )

    @property
    def dimensions(self) -> int:
        return 2 * self.first.shape[1]

    @property
    def cell_count(self) -> int:
        return len(self.first) * len(self.second)

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        first, second = np.hsplit(vectors, 2)
        return (
            _find_nearest_centroids(first, self.first) * len(self.second)
            + _find_nearest_centroids(second, self.second)
        ).astype(np.int32)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell IDs by ascending summed distance. The heap holds only the frontier of the two sorted lists."""
        rows, row_distances = _rank_centroids(query[: self.dimensions // 2], self.first)
        columns, column_distances = _rank_centroids(
            query[self.dimensions // 2 :], self.second
        )
        frontier = [(row_distances[0] + column_distances[0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            yield rows[i] * len(columns) + columns[j]
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(
                    frontier, (row_distances[i + 1] + column_distances[0], i + 1, 0)
                )
            if j + 1 < len(columns):
                heapq.heappush(
                    frontier, (row_distances[i] + column_distances[j + 1], i, j + 1)
                )


def _rank_centroids(
    subvector: np.ndarray, centroids: np.ndarray
) -> tuple[list[int], list[float]]:
    distances = -(centroids @ subvector)
    order = np.argsort(distances, kind="stable")
    return order.tolist(), distances[order].tolist()


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    blocks = np.array_split(points, len(points) // 2048 + 1)
    return np.concatenate(
        [(block @ centroids.T - half_squared_norms).argmax(axis=1) for block in blocks]
    )


def _fit_kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Fit k-means on deduplicated points, so that a heavily repeated vector doesn't bias the centroids."""
    points = np.unique(points, axis=0)
    centroids = np.random.default_rng(0).permutation(points)[:n_centroids].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(assignments, column, len(centroids)) for column in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
