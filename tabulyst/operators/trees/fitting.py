"""Fit a single learner or multiple candidates across subsets, sharing trees where possible."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tabulyst.operators.table import union_by_name
from tabulyst.operators.trees.boosting import boost
from tabulyst.operators.trees.branches import (
    DistributedTreeGroup,
    grow_subtrees,
    assign_bundles,
)
from tabulyst.operators.trees.ensemble import TreeEnsemble
from tabulyst.operators.trees.learners import Learner
from tabulyst.operators.trees.nodes import Nodes, attach_subtrees
from tabulyst.operators.trees.splitting import Sample
from tabulyst.operators.trees.tops import grow_top_levels
from tabulyst.operators.trees.training_set import (
    Block,
    Task,
    TrainingSet,
    subset_row_indices,
)
from tabulyst.support.batches import load
from tabulyst.support.parallel import run_concurrently, num_tasks_for_operations

MAX_MODEL_BYTES = 96 << 20
MAX_TOP_NODES = 1 << 20
MAX_BUNDLE_BYTES = 128 << 20
MAX_BUNDLE_ROWS = 1 << 20
SUBTREES_PER_BUNDLE = 4
# Bundle IDs seed the RNG, so the number of bundles must not depend on cluster size.
MIN_BUNDLES = 16
# Growing a subtree of this many rows in one task is faster than another distributed pass.
MIN_SUBTREE_ROWS = 1 << 15
# Headroom for unbalanced splits, which leave many nodes far below the subtree row limit.
TOP_NODES_PER_SUBTREE = 8

# Per-row bootstrap sample counts: 4096 evenly spaced quantiles of Poisson(1).
POISSON_LOOKUP_TABLE = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(4096) + 0.5) / 4096,
).astype(np.uint8)


@dataclass(frozen=True, eq=False)
class Candidates:
    """Fitted ensembles, each paired with the indices of the candidate learners it represents."""

    ensembles: list[tuple[TreeEnsemble, list[int]]]

    def transform(
        self, df: DataFrame, subset_filters: Sequence[Column] | None = None
    ) -> DataFrame:
        """Score each row per ``candidate`` and ``subset``, as ``transform_all`` does."""
        return union_by_name(
            *(
                ensemble.transform_all(df, subset_filters)
                .withColumn("candidate", lit(candidate_indices)[col("variant")])
                .drop("variant")
                for ensemble, candidate_indices in self.ensembles
            )
        )


def fit(df: DataFrame, task: Task, learner: Learner) -> TreeEnsemble:
    """Train one model on all rows of ``df``."""
    return fit_on(TrainingSet.prepare(df, task), learner)


def fit_on(data: TrainingSet, *variants: Learner) -> TreeEnsemble:
    """Train on each prepared subset. Variants may differ only in ``trees`` and ``max_depth``."""
    learner = replace(
        variants[0],
        trees=max(variant.trees for variant in variants),
        max_depth=max(variant.max_depth for variant in variants),
    )
    if not learner.random_thresholds:
        data = data.binned(learner.max_bins)
    cells_per_row = (
        learner.trees * len(data.subsets) * learner.features_per_split(data.width)
    )
    data = replace(
        data,
        blocks=data.blocks.coalesce(
            num_tasks_for_operations(data.rows * cells_per_row)
        ),
    )
    if learner.method == "average":
        trees = _grow_forests(data, learner)
    else:
        trees = boost(data, learner, MAX_MODEL_BYTES)
    return TreeEnsemble(
        data.task, data.width, data.edges, variants, len(data.subsets), trees
    )


def fit_candidates(data: TrainingSet, learners: Sequence[Learner]) -> Candidates:
    """Train every learner on every subset.

    A small forest is a prefix of a larger one, and a shallow tree is a truncated deeper one, so
    learners that differ only in tree count and depth share their trees.
    """
    indices_by_config = defaultdict(list)
    for index, learner in enumerate(learners):
        base_config = replace(
            learner, trees=1, max_depth=learner.max_depth if learner.max_leaves else 1
        )
        indices_by_config[
            base_config if learner.method == "average" else learner
        ].append(index)
    groups = list(indices_by_config.values())
    jobs = [
        partial(fit_on, data, *(learners[index] for index in group)) for group in groups
    ]
    ensembles = run_concurrently(data.blocks.frame.sparkSession, jobs)
    return Candidates(list(zip(ensembles, groups, strict=True)))


def _grow_forests(
    data: TrainingSet, learner: Learner
) -> Nodes | list[DistributedTreeGroup]:
    """Grow trees in groups whose top levels fit in memory; collect small models to the driver."""
    if (learner.criterion == "variance") != (data.task.classes == 0):
        raise ValueError(
            "use the criterion 'variance' for regression, and only for regression"
        )
    trees = range(learner.trees * len(data.subsets))
    rng = np.random.default_rng(learner.seed)
    row_bytes = data.width * (8 if data.edges is None else 1)
    max_rows = min(MAX_BUNDLE_ROWS, MAX_BUNDLE_BYTES // row_bytes)
    target_rows = len(trees) * data.rows // MIN_BUNDLES
    bundle_rows = min(max(target_rows, 1), max_rows)
    subtree_rows = min(
        max(target_rows, MIN_SUBTREE_ROWS), max_rows // SUBTREES_PER_BUNDLE
    )
    top_nodes = min(
        2 << learner.max_depth, TOP_NODES_PER_SUBTREE * (data.rows // subtree_rows + 1)
    )
    group_size = max(
        1,
        MAX_TOP_NODES // (4 * learner.max_leaves if learner.max_leaves else top_nodes),
    )
    tree_groups = [
        _grow_tree_group(
            data,
            learner,
            trees[start : start + group_size],
            subtree_rows,
            bundle_rows,
            rng,
        )
        for start in trees[::group_size]
    ]
    if len(tree_groups) > 1:
        return tree_groups
    [tree_group] = tree_groups
    top = tree_group.bundles.top
    max_nodes = len(trees) * min(2 << learner.max_depth, 2 * data.rows)
    upper_bound_fits = max_nodes * top.nbytes <= MAX_MODEL_BYTES * top.size
    if upper_bound_fits or tree_group.stored_bytes() <= MAX_MODEL_BYTES:
        return attach_subtrees(
            top, list(load(tree_group.branches.toArrow().sort_by("bundle")["branches"]))
        )
    return tree_groups


def _grow_tree_group(
    data: TrainingSet,
    learner: Learner,
    trees: range,
    subtree_rows: int,
    bundle_rows: int,
    rng: np.random.Generator,
) -> DistributedTreeGroup:
    subsets = [data.subsets[tree // learner.trees] for tree in trees]
    salts = rng.integers(1 << 63, size=len(trees), dtype=np.uint64) * 2 + 1
    sampler = partial(_bootstrap_sample, subsets, salts if learner.bootstrap else None)
    top, pending_leaves = grow_top_levels(
        data, len(trees), learner, sampler, rng, subtree_rows
    )
    _fill_empty_roots(top, subsets)
    bundles = assign_bundles(top, pending_leaves, learner.criterion, bundle_rows)
    seed = int(rng.integers(1 << 63))
    waves = grow_subtrees(data, bundles.only(pending_leaves), learner, sampler, seed)
    return DistributedTreeGroup(trees[0], bundles, waves)


def _fill_empty_roots(top: Nodes, subsets: list[int]) -> None:
    """Fill empty roots with the summed root statistics of their forest.

    This is needed because a bootstrap sample of very few rows can be empty.
    """
    root_stats = top.stats[: len(subsets)]
    totals = np.zeros((max(subsets) + 1, root_stats.shape[1]))
    np.add.at(totals, subsets, root_stats)
    is_empty = ~root_stats.any(axis=1)
    root_stats[is_empty] = totals[subsets][is_empty]


def _bootstrap_sample(
    subsets: list[int], salts: np.ndarray | None, block: Block, tree: int
) -> Sample:
    """Resample a tree's subset by hashing each row's key with the tree's odd salt, if given."""
    rows = subset_row_indices(block, subsets[tree])
    if salts is None:
        return Sample(rows, block["label"][rows], None)
    hashes = block["key"][rows].view(np.uint64) * salts[tree] >> np.uint64(52)
    counts = POISSON_LOOKUP_TABLE[hashes.view(np.int64)]
    sampled = np.flatnonzero(counts > 0)
    return Sample(
        rows[sampled], block["label"][rows[sampled]], counts[sampled].astype(np.float64)
    )
