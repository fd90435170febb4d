"""The in-memory part of a vector index: balanced centroids and their nearest-neighbour graph.

All vectors are L2-normalized, and all distances are cosine distances (1 - cosine similarity).
"""

from dataclasses import dataclass

import numpy as np

_NEAR_EDGES, _FAR_EDGES = 20, 3
_MIN_BEAM_WIDTH = 24
_ROW_BATCH_SIZE = 512
_BOUNDARY_RATIO = 1.5


def unit(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-300)


@dataclass(frozen=True)
class CentroidGraph:
    """A graph with one centroid per posting list. ``edges`` holds each centroid's neighbours."""

    centroids: np.ndarray
    edges: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_lists: int, seed: int) -> "CentroidGraph":
        """Split the sample into ``num_lists`` balanced clusters and connect their centroids."""
        rng = np.random.default_rng(seed)
        if not len(sample):
            sample = np.ones((1, sample.shape[1]))
        centres = _bisecting_kmeans(sample, min(max(num_lists, 1), len(sample)), rng)
        centroids = np.unique(
            _refine_centroids(sample, unit(np.array(centres))).round(12), axis=0
        )
        return cls(centroids, _build_neighbour_graph(centroids, rng))

    def assign(self, vectors: np.ndarray, replicas: int) -> np.ndarray:
        """Return each vector's posting list ids, nearest first, padded with -1.

        Only vectors near a cluster boundary are replicated. A list is skipped if its centroid is
        closer to an already assigned centroid than to the vector, since queries tend to probe both
        lists anyway.
        """
        distances = 1 - vectors @ self.centroids.T
        rows = np.arange(len(vectors))
        num_candidates = min(4 * replicas, len(self.centroids))
        nearest = np.argpartition(distances, num_candidates - 1, axis=1)[
            :, :num_candidates
        ]
        nearest = nearest[
            rows[:, None], distances[rows[:, None], nearest].argsort(axis=1)
        ]
        assigned = np.full((len(vectors), replicas), -1, np.int32)
        counts = np.ones(len(vectors), int)
        assigned[:, 0] = nearest[:, 0]
        max_distance = _BOUNDARY_RATIO * distances[rows, nearest[:, 0]]
        for candidate in nearest.T[1:]:
            distance = distances[rows, candidate]
            centroid_distances = 1 - np.einsum(
                "nrd,nd->nr", self.centroids[assigned], self.centroids[candidate]
            )
            accepted = (counts < replicas) & (distance <= max_distance)
            accepted &= (
                (centroid_distances >= distance[:, None]) | (assigned < 0)
            ).all(axis=1)
            assigned[accepted, counts[accepted]] = candidate[accepted]
            counts += accepted
        return assigned

    def search(
        self, queries: np.ndarray, num_probes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's nearest centroids and their distances, using batched beam search."""
        num_queries = len(queries)
        width = min(max(num_probes, _MIN_BEAM_WIDTH), len(self.centroids))
        beam = np.zeros((num_queries, width), np.int32)
        distances = np.full((num_queries, width), np.inf)
        distances[:, 0] = 1 - queries @ self.centroids[0]
        frontier = np.isfinite(distances)
        visited = np.zeros((num_queries, len(self.centroids)), bool)
        visited[:, 0] = True
        while (rows := np.flatnonzero(frontier.any(axis=1))).size:
            beam_idx = frontier[rows].argmax(axis=1)
            frontier[rows, beam_idx] = False
            neighbours = self.edges[beam[rows, beam_idx]]
            is_new = ~visited[rows[:, None], neighbours]
            visited[rows[:, None], neighbours] = True
            new_distances = 1 - np.einsum(
                "ned,nd->ne", self.centroids[neighbours], queries[rows]
            )
            new_distances[~is_new] = np.inf
            best = np.hstack([distances[rows], new_distances]).argsort(
                axis=1, kind="stable"
            )[:, :width]
            for state, added in (
                (beam, neighbours),
                (distances, new_distances),
                (frontier, is_new),
            ):
                state[rows] = np.take_along_axis(
                    np.hstack([state[rows], added]), best, axis=1
                )
        return beam[:, :num_probes], np.maximum(distances[:, :num_probes], 1e-9)


def _bisecting_kmeans(
    vectors: np.ndarray, k: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Find ``k`` centroids by recursive 2-means, sizing each side by its number of clusters."""
    if k == 1:
        return [vectors.mean(axis=0)]
    split_idx = len(vectors) * (k // 2) // k
    direction = rng.normal(size=vectors.shape[1])
    for _ in range(6):
        low, high = np.split(
            vectors[np.argpartition(vectors @ direction, split_idx)], [split_idx]
        )
        direction = high.mean(axis=0) - low.mean(axis=0)
    return _bisecting_kmeans(low, k // 2, rng) + _bisecting_kmeans(
        high, k - k // 2, rng
    )


def _refine_centroids(
    sample: np.ndarray, centroids: np.ndarray, iterations: int = 6
) -> np.ndarray:
    """Run k-means iterations with a penalty on oversized clusters to keep sizes balanced."""
    penalties = np.zeros(len(centroids))
    for _ in range(iterations):
        batches = np.split(sample, range(_ROW_BATCH_SIZE, len(sample), _ROW_BATCH_SIZE))
        labels = np.concatenate(
            [(batch @ centroids.T - penalties).argmax(axis=1) for batch in batches]
        )
        size_ratios = (
            np.bincount(labels, minlength=len(centroids)) * len(centroids) / len(sample)
        )
        mean_distance = 1 - np.einsum("nd,nd->", sample, centroids[labels]) / len(
            sample
        )
        penalties += 0.02 * mean_distance * np.minimum(size_ratios - 1, 1)
        sums = 1e-6 * centroids
        np.add.at(sums, labels, sample)
        centroids = unit(sums)
    return centroids


def _build_neighbour_graph(
    centroids: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Link each centroid to its nearest neighbours, a few random centroids and the next by index.

    The edge to the next centroid guarantees that every centroid is reachable.
    """
    count = len(centroids)
    degree = min(_NEAR_EDGES + _FAR_EDGES + 1, count)
    edges = []
    for rows in np.split(
        np.arange(count), range(_ROW_BATCH_SIZE, count, _ROW_BATCH_SIZE)
    ):
        distances = 1 - centroids[rows] @ centroids.T
        forced_edges = np.column_stack(
            [rows + 1, rng.integers(count, size=(len(rows), _FAR_EDGES))]
        )
        np.put_along_axis(distances, forced_edges % count, -1, axis=1)
        edges.append(np.argpartition(distances, degree - 1, axis=1)[:, :degree])
    return np.vstack(edges).astype(np.int32)
