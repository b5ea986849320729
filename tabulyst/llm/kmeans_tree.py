"""A hierarchical k-means tree over unit vectors, with best-bin-first traversal.

Based on Muja and Lowe (2009), using spherical k-means because the metric is cosine similarity.
"""

from __future__ import annotations

import heapq
import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LLOYD_STEPS = 8


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree stored in breadth-first order, with the root at index 0.

    The children of node ``n`` are ``first[n]:first[n + 1]``. A leaf has no children and is
    identified by its node index.
    """

    centers: np.ndarray
    first: list[int]

    @classmethod
    def fit(
        cls, points: np.ndarray, branching: int, leaf_points: int, seed: int
    ) -> KMeansTree:
        """Split unit vectors until each leaf has at most ``leaf_points``, or only duplicates."""
        rng = np.random.default_rng(seed)
        centers = [np.zeros(points.shape[1], points.dtype)]
        child_offsets = []
        queue = deque([np.arange(len(points))])
        while queue:
            members = queue.popleft()
            child_offsets.append(len(centers))
            num_clusters = min(branching, math.ceil(len(members) / leaf_points))
            if num_clusters > 1:
                child_centers, labels = _spherical_kmeans(
                    points[members], num_clusters, rng
                )
                if len(unique_labels := np.unique(labels)) > 1:
                    centers += list(child_centers[unique_labels])
                    queue += [members[labels == label] for label in unique_labels]
        return cls(np.array(centers), [*child_offsets, len(centers)])

    def descend(self, points: np.ndarray) -> np.ndarray:
        """Assign each unit vector to a leaf by greedily following the nearest child."""
        leaves = np.empty(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, members = stack.pop()
            start, end = self.first[node : node + 2]
            if start == end:
                leaves[members] = node
            else:
                labels = (points[members] @ self.centers[start:end].T).argmax(axis=1)
                stack += [
                    (start + label, members[labels == label])
                    for label in np.unique(labels)
                ]
        return leaves

    def best_bins(self, point: np.ndarray) -> Iterator[int]:
        """Lazily yield all leaves, always expanding the queued branch with the nearest centre."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            start = self.first[node]
            end = self.first[node + 1]
            if start == end:
                yield node
                continue
            for child, cosine in enumerate(
                (self.centers[start:end] @ point).tolist(), start
            ):
                heapq.heappush(queue, (-cosine, child))


def _spherical_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``num_clusters`` unit centres, seeded by k-means++, and each point's label."""
    initial_centers = []
    distances = np.full(len(points), 2.0)
    while len(initial_centers) < num_clusters and distances.max() > 1e-6:
        initial_centers.append(
            points[rng.choice(len(points), p=distances / distances.sum())]
        )
        distances = np.clip(1 - points @ initial_centers[-1], 0, distances)
    centers = np.array(initial_centers)
    for _ in range(LLOYD_STEPS):
        labels = (points @ centers.T).argmax(axis=1)
        sums = (labels == np.arange(len(centers))[:, None]).astype(
            points.dtype
        ) @ points
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centers = np.divide(sums, norms, out=centers, where=norms > 0)
    return centers, (points @ centers.T).argmax(axis=1)
