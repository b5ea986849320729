"""k-means with restarts.

Searching ``k`` from 2 to 20 with ten starts each requires 190 fits. Here all fits share the same
passes over the data, whereas MLlib would scan it separately for each one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tabulyst.functions.columns import ColumnOrName, col
from tabulyst.functions.randomness import random_fraction, random_key
from tabulyst.support.batches import BlockDataset, to_numpy
from tabulyst.support.parallel import ensure_min_partitions, num_tasks_for_operations
from tabulyst.support.vectors import (
    as_matrix,
    get_count_and_dimension,
    downcast_lossless,
    row_slices,
    squared_distances,
    squared_norms,
)

MAX_ITERATIONS = 300
# Convergence threshold for the squared centre shift, as a fraction of the mean feature variance.
SHIFT_TOLERANCE = 1e-4
SEEDING_PASSES = 3
# Number of multiplications in a matrix product that cost as much as one other array operation.
PRODUCTS_PER_OPERATION = 64
SAMPLE_ROWS_PER_REPRESENTATIVE = 64
# A fit can take hundreds of passes, so larger partial results are reduced before being collected.
COLLECTED_BYTES_PER_PASS = 1 << 20

# Computes :func:`cluster_totals` over all vectors for several sets of centres.
ClusterTotalsFunction = Callable[[list[np.ndarray]], np.ndarray]


def fit_kmeans(
    df: DataFrame,
    id_column: str,
    features: ColumnOrName,
    ks: Iterable[int],
    starts: int = 10,
    seed: int = 0,
) -> dict[int, np.ndarray]:
    """Return the centres of the best of ``starts`` fits for each ``k``, sorted by their mean.

    Fewer than ``k`` centres are returned only if there are fewer than ``k`` distinct vectors.
    No cluster is empty.
    """
    ks = list(ks)
    num_rows, width = get_count_and_dimension(df, features)
    if not num_rows:
        return {k: np.zeros((0, 0)) for k in ks}
    rng = np.random.default_rng(seed)
    with _pack_blocks(
        df, id_column, features, seed, num_rows * sum(ks) * starts, width
    ).cached() as blocks:
        candidates = _sample_seed_candidates(blocks, 2 * max(ks) + 8, width, rng)
        compute_totals = partial(_aggregate_cluster_totals, blocks)
        weights = np.maximum(compute_totals([candidates])[:, 0], 1)
        initial_centers = [
            kmeans_plus_plus(candidates, weights, k, rng)
            for k in ks
            for _ in range(starts)
        ]
        tolerance = shift_tolerance(candidates, weights)
        centers, costs = lloyd(compute_totals, initial_centers, candidates, tolerance)
        best_fits = costs.reshape(len(ks), starts).argmin(axis=1) + starts * np.arange(
            len(ks)
        )
        # The final update may have left a cluster empty; one more iteration reseeds it.
        best_centers, _ = lloyd(
            compute_totals, [centers[fit] for fit in best_fits], candidates, tolerance
        )
    return dict(zip(ks, map(sorted_centers, best_centers), strict=True))


def select_representatives(
    df: DataFrame,
    id_column: str,
    features: ColumnOrName,
    count: int,
    shape: tuple[int, int],
    seed: int = 0,
) -> np.ndarray:
    """Return up to ``count`` vectors that approximate the distribution of the data.

    ``df`` must be non-empty and have the given ``shape``. The vectors are used as pivots and
    landmarks, so a few k-means iterations on a sample are sufficient.
    """
    (num_rows, width), sample_size = shape, SAMPLE_ROWS_PER_REPRESENTATIVE * count
    sample_df = df.filter(
        random_fraction(lit("sample"), id_column, seed=seed) * num_rows < sample_size
    )
    blocks = _pack_blocks(
        sample_df, id_column, features, seed, min(num_rows, sample_size) * count, width
    )
    initial_centers = _sample_by_distance(
        blocks, np.zeros((0, width)), count, np.random.default_rng(seed)
    )
    [centers], _ = lloyd(
        partial(_aggregate_cluster_totals, blocks),
        [initial_centers],
        initial_centers,
        tolerance=0,
        iterations=3,
    )
    return centers


def kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++ (Arthur and Vassilvitskii, 2007) on distinct weighted points."""

    def compute_costs(center_index: int) -> np.ndarray:
        return squared_norms(points - points[center_index]) * weights

    center_indices = [rng.choice(len(points), p=weights / weights.sum())]
    min_costs = compute_costs(center_indices[0])
    while len(center_indices) < k and min_costs.any():
        trials = rng.choice(
            len(points), 2 + int(np.log(k)), p=min_costs / min_costs.sum()
        )
        trial_costs = np.minimum(list(map(compute_costs, trials)), min_costs)
        best_trial = trial_costs.sum(axis=1).argmin()
        center_indices.append(trials[best_trial])
        min_costs = trial_costs[best_trial]
    return points[center_indices]


def shift_tolerance(points: np.ndarray, weights: np.ndarray) -> float:
    """Return the convergence threshold for the squared centre shift, scaled by data variance."""
    variances = np.average((points - np.average(points, 0, weights)) ** 2, 0, weights)
    return SHIFT_TOLERANCE * variances.mean()


def lloyd(
    compute_totals: ClusterTotalsFunction,
    initial_centers: list[np.ndarray],
    spares: np.ndarray,
    tolerance: float,
    iterations: int = MAX_ITERATIONS,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Run Lloyd's algorithm for all fits, excluding converged fits from later passes."""
    centers, costs, active_fits = (
        list(initial_centers),
        np.zeros(len(initial_centers)),
        list(range(len(initial_centers))),
    )
    for _ in range(iterations):
        if not active_fits:
            break
        totals = compute_totals([centers[fit] for fit in active_fits])
        active_fits = lloyd_step(centers, costs, active_fits, totals, spares, tolerance)
    return centers, costs


def lloyd_step(
    centers: list[np.ndarray],
    costs: np.ndarray,
    moving: list[int],
    totals: np.ndarray,
    spares: np.ndarray,
    tolerance: float,
) -> list[int]:
    """Update the centres and costs of the ``moving`` fits in place; return the unconverged fits.

    An empty cluster is reseeded with the point in ``spares`` farthest from its nearest centre.
    """
    unconverged_fits = []
    for fit, fit_slice in zip(
        moving, _center_slices([centers[fit] for fit in moving]), strict=True
    ):
        counts = totals[fit_slice, :1]
        distances = totals[fit_slice, 1]
        sums = totals[fit_slice, 2:]
        means = np.where(counts > 0, sums / np.maximum(counts, 1), centers[fit])
        shifts = squared_norms(means - centers[fit])
        costs[fit] = (distances - counts[:, 0] * shifts).sum()
        for empty_cluster in np.flatnonzero(counts == 0):
            spare_distances = _min_squared_distances(spares, means)
            if spare_distances.any():
                means[empty_cluster], shifts[empty_cluster] = (
                    spares[spare_distances.argmax()],
                    np.inf,
                )
        centers[fit] = means
        if shifts.sum() > tolerance:
            unconverged_fits.append(fit)
    return unconverged_fits


def cluster_totals(
    fits: list[np.ndarray], vectors: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    """Sum the weights, squared distances and vectors assigned to each centre of each fit."""
    all_centers = np.vstack(fits)
    fit_slices = _center_slices(fits)
    totals = np.zeros((len(all_centers), 2 + all_centers.shape[1]))
    for chunk in row_slices(len(vectors), len(all_centers)):
        points = vectors[chunk].astype(np.float64)
        distances = squared_distances(points, all_centers)
        nearest = np.column_stack(
            [
                distances[:, fit_slice].argmin(axis=1) + fit_slice.start
                for fit_slice in fit_slices
            ]
        )
        assignments = np.zeros_like(distances)
        np.put_along_axis(
            assignments, nearest, 1 if weights is None else weights[chunk, None], axis=1
        )
        totals[:, 0] += assignments.sum(axis=0)
        totals[:, 1] += np.einsum("ij,ij->j", assignments, distances)
        totals[:, 2:] += assignments.T @ points
    return totals


def sorted_centers(centers: np.ndarray) -> np.ndarray:
    """Sort centres by their mean so that cluster ids have a meaningful order."""
    return centers[np.lexsort([*centers.T[::-1], centers.mean(axis=1).round(9)])]


def _pack_blocks(
    df: DataFrame,
    id_column: str,
    features: ColumnOrName,
    seed: int,
    distances_per_pass: int,
    width: int,
) -> BlockDataset:
    def to_block(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return to_numpy(table["key"]), downcast_lossless(as_matrix(table["vector"]))

    num_tasks = num_tasks_for_operations(
        distances_per_pass * (1 + width // PRODUCTS_PER_OPERATION)
    )
    keyed_df = df.select(
        random_key(id_column, seed=seed).alias("key"), col(features).alias("vector")
    )
    return BlockDataset.pack(
        ensure_min_partitions(keyed_df, num_tasks), to_block
    ).coalesce(num_tasks)


def _sample_seed_candidates(
    blocks: BlockDataset, samples_per_pass: int, width: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample candidates with k-means|| (Bahmani et al., 2012) to cover small, distant clusters."""
    candidates = np.zeros((0, width))
    for _ in range(SEEDING_PASSES):
        candidates = np.unique(
            np.vstack(
                [
                    candidates,
                    _sample_by_distance(blocks, candidates, samples_per_pass, rng),
                ]
            ),
            axis=0,
        )
    return candidates


def _sample_by_distance(
    blocks: BlockDataset, candidates: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample distinct vectors, weighted by squared distance to the nearest candidate.

    Sampling is uniform if ``candidates`` is empty.
    """
    salt = rng.integers(1 << 63, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def select_top_distinct(
        priority: np.ndarray, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        index_by_vector = {}
        for index in np.argsort(-priority):
            index_by_vector.setdefault((points[index] + 0.0).tobytes(), index)
            if len(index_by_vector) == count:
                break
        top_indices = list(index_by_vector.values())
        return priority[top_indices], points[top_indices].astype(np.float64)

    def sample_block(block: tuple) -> tuple[np.ndarray, np.ndarray]:
        keys, points = block
        exponential_draws = -np.log(
            (keys.view(np.uint64) * salt >> np.uint64(12)) / 2**52 + 2.0**-53
        )
        if not len(candidates):
            return select_top_distinct(1 / exponential_draws, points)
        return select_top_distinct(
            _min_squared_distances(points, candidates) / exponential_draws, points
        )

    def merge_samples(left: tuple, right: tuple) -> tuple[np.ndarray, np.ndarray]:
        return select_top_distinct(*map(np.concatenate, zip(left, right, strict=True)))

    return blocks.aggregate(
        sample_block, merge_samples, summary_bytes=8 * count * candidates.shape[1]
    )[1]


def _min_squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return each point's squared distance to its nearest centre; exactly 0 if they are equal."""
    chunks = (
        points[row_slice] for row_slice in row_slices(len(points), sum(centers.shape))
    )
    offsets = (
        chunk - centers[squared_distances(chunk, centers).argmin(axis=1)]
        for chunk in chunks
    )
    return np.concatenate(list(map(squared_norms, offsets)))


def _aggregate_cluster_totals(
    blocks: BlockDataset, fits: list[np.ndarray]
) -> np.ndarray:
    size_bytes = sum(centers.nbytes for centers in fits)
    return blocks.aggregate(
        lambda block: cluster_totals(fits, block[1]),
        summary_bytes=size_bytes,
        collected_bytes=COLLECTED_BYTES_PER_PASS,
    )


def _center_slices(fits: list[np.ndarray]) -> list[slice]:
    return [
        slice(*bounds) for bounds in pairwise(np.cumsum([0, *map(len, fits)]).tolist())
    ]
