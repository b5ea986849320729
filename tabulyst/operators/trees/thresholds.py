"""Candidate split thresholds for each feature, computed from a quantile sketch of all rows.

The sketch counts each distinct value of a feature. If they exceed its capacity, it truncates their
low-order bits until they fit (Epicoco et al., "UDDSketch", 2020). Rows are not sampled, so rare
values are still represented, and the result is independent of the merge order.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from tabulyst.support.batches import BlockDataset

ENTRIES_PER_BIN = 32
KEY_BITS = 64
SIGN_BIT = np.uint64(1 << 63)

# The feature, key and count of each entry, in sorted order, then the bits dropped per feature.
Sketch = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def bin_edges(blocks: BlockDataset, n_features: int, max_bins: int) -> list[np.ndarray]:
    """Return bin edges per feature: between distinct values, or at quantiles if there are many."""
    capacity = ENTRIES_PER_BIN * max_bins
    sketch = blocks.aggregate(
        lambda block: _build_sketch(block["bins"], capacity),
        lambda left, right: _merge_sketches(left, right, capacity),
        summary_bytes=24 * n_features * capacity,
    )
    if sketch is None:
        return [np.zeros(0)] * n_features
    features, keys, counts, dropped_bits = sketch
    feature_ranges = pairwise(np.searchsorted(features, np.arange(n_features + 1)))
    return [
        _edges_from_sketch(keys[start:end], counts[start:end], bits, max_bins)
        for (start, end), bits in zip(feature_ranges, dropped_bits)
    ]


def _build_sketch(matrix: np.ndarray, capacity: int) -> Sketch:
    sorted_values = np.sort(
        matrix.T.astype(np.result_type(matrix, np.float32), order="C")
    )
    is_run_start = np.ones(sorted_values.shape, bool)
    is_run_start[:, 1:] = sorted_values[:, 1:] != sorted_values[:, :-1]
    starts = np.flatnonzero(is_run_start)
    bits = (sorted_values.take(starts).astype(np.float64) + 0.0).view(np.uint64)
    keys = np.where(bits >= SIGN_BIT, ~bits, bits | SIGN_BIT)
    counts = np.diff(starts, append=sorted_values.size)
    return _compress_sketch(
        starts // len(matrix), keys, counts, np.zeros(len(sorted_values), int), capacity
    )


def _merge_sketches(left: Sketch, right: Sketch, capacity: int) -> Sketch:
    features, keys, counts = map(np.concatenate, zip(left[:3], right[:3], strict=True))
    order = np.lexsort([keys, features])
    dropped_bits = np.maximum(left[3], right[3])
    return _compress_sketch(
        features[order], keys[order], counts[order], dropped_bits, capacity
    )


def _compress_sketch(
    features: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
    dropped_bits: np.ndarray,
    capacity: int,
) -> Sketch:
    """Truncate and merge keys until each feature has at most ``capacity`` entries.

    Adjacent keys remain distinct as long as their most significant differing bit is retained.
    """
    differing_bits = (keys[1:] ^ keys[:-1]) * (features[1:] == features[:-1])
    _, bit_lengths = np.frexp(
        (differing_bits & ~(differing_bits >> np.uint64(1))).astype(np.float64)
    )
    length_counts = np.bincount(
        features[1:] * (KEY_BITS + 1) + bit_lengths,
        None,
        dropped_bits.size * (KEY_BITS + 1),
    )
    merge_counts = length_counts.reshape(len(dropped_bits), -1).cumsum(axis=1)
    dropped_bits = np.maximum(
        dropped_bits, (merge_counts[:, -1:] - merge_counts < capacity).argmax(axis=1)
    )
    shifts = dropped_bits.astype(np.uint64)[features]
    keys = keys >> shifts << shifts
    starts = np.flatnonzero(
        np.append(True, (keys[1:] != keys[:-1]) | (features[1:] != features[:-1]))
    )
    return features[starts], keys[starts], np.add.reduceat(counts, starts), dropped_bits


def _edges_from_sketch(
    keys: np.ndarray, counts: np.ndarray, dropped_bits: int, max_bins: int
) -> np.ndarray:
    lower = _decode_keys(keys[:-1] | np.uint64((1 << int(dropped_bits)) - 1))
    upper = _decode_keys(keys[1:])
    midpoints = lower / 2 + upper / 2
    edges = np.where(midpoints < upper, midpoints, lower)
    if len(keys) <= max_bins:
        return edges
    # Cap each value's weight at one bin, leaving the remaining bins for less frequent values.
    top_k_totals = np.append(0, np.sort(counts)[:-max_bins:-1].cumsum())
    rows_per_bin = ((counts.sum() - top_k_totals) / np.arange(max_bins, 0, -1)).min()
    bin_fractions = np.minimum(counts / rows_per_bin, 1)
    return edges[np.diff(np.floor(bin_fractions.cumsum() - bin_fractions / 2)) > 0]


def _decode_keys(keys: np.ndarray) -> np.ndarray:
    return np.where(keys >= SIGN_BIT, keys ^ SIGN_BIT, ~keys).view(np.float64)
