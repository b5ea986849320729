"""Build a sequence packing plan from a histogram of piece lengths.

Based on Krell et al. (2021): enumerate the patterns of up to three lengths that fill a sequence
exactly, then fit their repeat counts by non-negative least squares. The counts are rounded and
capped by the available pieces, and the remaining pieces are packed with best-fit decreasing. The
problem size depends on the capacity, not on the number of pieces.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np

MAX_WORKING_SETS = 40
STEPS_PER_WORKING_SET = 80
TOLERANCE = 1e-4


class PackingPattern(NamedTuple):
    """A combination of piece ``lengths`` that is used for ``repeats`` sequences."""

    lengths: tuple[int, ...]
    repeats: int


def plan_patterns(histogram: np.ndarray) -> list[PackingPattern]:
    """Return patterns that pack exactly ``histogram[n]`` pieces of each length ``n >= 1``.

    The histogram's last index is the capacity.
    """
    patterns = exact_patterns(histogram)
    # Weight by length, since a long leftover piece wastes more space than a short one.
    repeats = fit_repeats(patterns, histogram, np.linspace(0, 1, len(histogram)))
    plans = (
        _complete_plan(patterns, counts, histogram)
        for counts in _rounding_candidates(patterns, repeats)
    )
    return min(plans, key=lambda plan: sum(pattern.repeats for pattern in plan))


def exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """List all descending triples of observed lengths that sum to the capacity (0 = empty slot)."""
    capacity = len(histogram) - 1
    lengths = np.union1d(np.flatnonzero(histogram), [0])
    first, second = (grid.ravel() for grid in np.meshgrid(lengths, lengths))
    third = capacity - first - second
    is_valid = (first >= second) & (second >= third) & np.isin(third, lengths)
    return np.column_stack([first, second, third])[is_valid]


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by weighted non-negative least squares.

    The working set starts with the pairs and adds the patterns of steepest descent until none
    reduces the loss. This keeps the solution sparse, which limits rounding error. ``weights[0]``
    must be 0.
    """
    slot_lengths = np.ascontiguousarray(patterns.T)
    repeats = np.zeros(len(patterns))
    working_set = np.flatnonzero(slot_lengths[2] == 0)
    for _ in range(MAX_WORKING_SETS):
        repeats[working_set] = _projected_gradient_descent(
            slot_lengths[:, working_set], repeats[working_set], histogram, weights
        )
        residual = histogram - _count_pieces(
            slot_lengths[:, working_set], repeats[working_set], len(histogram)
        )
        neg_gradient = (weights * residual).take(slot_lengths).sum(axis=0)
        candidates = np.flatnonzero(neg_gradient > TOLERANCE * histogram.mean())
        if not len(candidates):
            break
        candidates = candidates[np.argsort(-neg_gradient[candidates])]
        steepest = [
            candidates[np.unique(row[candidates], return_index=True)[1]]
            for row in slot_lengths
        ]
        working_set = np.union1d(np.flatnonzero(repeats), np.concatenate(steepest))
    return repeats


def _count_pieces(
    slot_lengths: np.ndarray, repeats: np.ndarray, num_bins: int
) -> np.ndarray:
    return np.bincount(
        slot_lengths.ravel(), np.tile(repeats, len(slot_lengths)), num_bins
    )


def _projected_gradient_descent(
    slot_lengths: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Run accelerated projected gradient descent, scaling steps by per-pattern curvature bounds."""
    slot_counts = _count_pieces(slot_lengths, np.ones(len(repeats)), len(histogram))
    step_size = 1 / (weights * slot_counts).take(slot_lengths).sum(axis=0)
    lookahead = repeats
    for iteration in range(STEPS_PER_WORKING_SET):
        residual = histogram - _count_pieces(slot_lengths, lookahead, len(histogram))
        updated = np.maximum(
            lookahead + step_size * (weights * residual).take(slot_lengths).sum(axis=0),
            0,
        )
        lookahead = updated + iteration / (iteration + 3) * (updated - repeats)
        repeats = updated
    return repeats


def _rounding_candidates(patterns: np.ndarray, repeats: np.ndarray) -> list[np.ndarray]:
    """Return candidate roundings of the repeat counts.

    Some candidates omit triples, which can consume short pieces needed by leftover long ones.
    """
    rounded = np.rint(repeats)
    floored = np.floor(repeats + 1e-6)
    has_long_piece = patterns[:, 0] >= patterns[:, 1:].sum(axis=1)
    is_pair = patterns[:, 2] == 0
    return [rounded, floored, rounded * has_long_piece, rounded * is_pair]


def _complete_plan(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> list[PackingPattern]:
    """Cap each pattern's repeat count by the available pieces, then pack the remainder."""
    remaining, plan = histogram.tolist(), []
    for index in np.flatnonzero(repeats):
        lengths = tuple(filter(None, patterns[index].tolist()))
        count = min(
            int(repeats[index]),
            *(remaining[n] // m for n, m in Counter(lengths).items()),
        )
        for length in lengths:
            remaining[length] -= count
        plan += [PackingPattern(lengths, count)] * (count > 0)
    return plan + best_fit_decreasing(remaining)


def best_fit_decreasing(histogram: list[int]) -> list[PackingPattern]:
    """Run best-fit decreasing bin packing on a histogram, filling identical sequences in bulk."""
    capacity = len(histogram) - 1
    by_free_space = defaultdict(list, {capacity: [PackingPattern((), sum(histogram))]})
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            space = next(
                space for space in range(length, capacity + 1) if by_free_space[space]
            )
            lengths, repeats = by_free_space[space].pop()
            per_sequence = min(space // length, remaining)
            num_filled = min(repeats, remaining // per_sequence)
            by_free_space[space] += [PackingPattern(lengths, repeats - num_filled)] * (
                num_filled < repeats
            )
            by_free_space[space - per_sequence * length].append(
                PackingPattern(lengths + (length,) * per_sequence, num_filled)
            )
            remaining -= per_sequence * num_filled
    return [
        pattern
        for patterns in by_free_space.values()
        for pattern in patterns
        if pattern.lengths
    ]
