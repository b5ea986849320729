"""Boosting for binary (0/1) labels. At each stage, all subset models share the same data passes."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import numpy as np

from tabulyst.operators.trees.learners import Learner
from tabulyst.operators.trees.nodes import (
    Nodes,
    find_leaves,
    attach_subtrees,
    new_roots,
)
from tabulyst.operators.trees.splitting import Sample
from tabulyst.operators.trees.tops import grow_top_levels
from tabulyst.operators.trees.training_set import Block, TrainingSet, subset_row_indices
from tabulyst.support.small import TooLargeError

# Margins are checkpointed after this many stages; until then each pass applies the newer trees.
STAGES_PER_CHECKPOINT = 5
# Add half an average row's weight to each class to keep the log-odds of a pure node finite.
SMOOTHING = 0.5
MIN_HESSIAN = 1e-12


def boost(data: TrainingSet, learner: Learner, max_bytes: int) -> Nodes:
    """Fit a boosted model per subset, as regression trees whose mean output is the log-odds.

    Trees are ordered by subset. They are broadcast for scoring, so exceeding ``max_bytes`` raises
    ``TooLargeError``.
    """
    if data.task.classes != 2:
        raise ValueError("boosting needs a label with two classes")
    num_models = len(data.subsets)
    counts = _class_counts(data)
    is_adaboost = learner.method == "adaboost"
    # AdaBoost shifts log-weights to keep the mean weight near 1; gradient boosting starts at the
    # prior log-odds.
    shift = np.zeros(num_models) if is_adaboost else _log_odds(counts)
    rng = np.random.default_rng(learner.seed)

    stages: list[Nodes] = []
    while len(stages) < learner.trees:
        recent_stages: list[Nodes] = []
        with data.blocks.cached():
            for _ in range(min(STAGES_PER_CHECKPOINT, learner.trees - len(stages))):
                sampler = partial(
                    _build_boosting_sample,
                    learner,
                    data.subsets,
                    tuple(recent_stages),
                    shift,
                )
                nodes, _ = grow_top_levels(data, num_models, learner, sampler, rng)
                if is_adaboost:
                    node_values = _log_odds(nodes.stats)
                    weights = nodes.stats[:num_models].sum(axis=1)
                    shift = shift - np.log((weights + 1) / (counts.sum(axis=1) + 1))
                else:
                    hessian, neg_gradient = nodes.stats.T
                    node_values = (
                        learner.learning_rate
                        * neg_gradient
                        / np.maximum(hessian, MIN_HESSIAN)
                    )
                recent_stages.append(nodes._replace(stats=node_values))
            stages += recent_stages
            if sum(nodes.nbytes + nodes.stats.nbytes for nodes in stages) > max_bytes:
                raise TooLargeError(
                    "the boosted trees outgrow a broadcast; lower max_depth"
                )
            if len(stages) < learner.trees:
                updated_blocks = data.blocks.map(
                    partial(_update_margins, data.subsets, tuple(recent_stages))
                )
                data = replace(data, blocks=updated_blocks)
    return _as_regression_trees(stages, num_models, None if is_adaboost else shift)


def _class_counts(data: TrainingSet) -> np.ndarray:
    subsets = data.subsets

    def count_labels(block: Block) -> np.ndarray:
        labels = (
            block["label"][subset_row_indices(block, subset)].astype(np.intp)
            for subset in subsets
        )
        return np.array([np.bincount(label, minlength=2) for label in labels])

    counts = data.blocks.aggregate(count_labels, summary_bytes=16 * len(subsets))
    return np.zeros((len(subsets), 2)) if counts is None else counts


def _log_odds(class_weights: np.ndarray) -> np.ndarray:
    return np.log((class_weights[:, 1] + SMOOTHING) / (class_weights[:, 0] + SMOOTHING))


def _margins(
    block: Block, rows: np.ndarray, model: int, recent: tuple[Nodes, ...]
) -> np.ndarray:
    """Compute one model's margin for each row: the sum of leaf values over all trees so far."""
    margins = block.get(f"margins_{model}", np.zeros(len(rows)))
    for nodes in recent:
        margins = margins + nodes.stats[find_leaves(nodes, block["bins"], rows, model)]
    return margins


def _update_margins(
    subsets: tuple[int, ...], recent: tuple[Nodes, ...], block: Block
) -> Block:
    margins = {
        f"margins_{model}": _margins(
            block, subset_row_indices(block, subset), model, recent
        )
        for model, subset in enumerate(subsets)
    }
    return {**block, **margins}


def _build_boosting_sample(
    learner: Learner,
    subsets: tuple[int, ...],
    recent: tuple[Nodes, ...],
    shift: np.ndarray,
    block: Block,
    model: int,
) -> Sample:
    """Build the next tree's sample from error-weighted labels or the Newton working response."""
    rows = subset_row_indices(block, subsets[model])
    label = block["label"][rows]
    margins = _margins(block, rows, model, recent)
    if learner.method == "adaboost":
        log_weight = learner.learning_rate * (0.5 - label) * margins
        return Sample(rows, label, np.exp(log_weight + shift[model]))
    probability = (1 + np.tanh((margins + shift[model]) / 2)) / 2
    hessian = np.maximum(probability * (1 - probability), MIN_HESSIAN)
    return Sample(rows, (label - probability) / hessian, hessian)


def _as_regression_trees(
    stages: list[Nodes], models: int, prior: np.ndarray | None
) -> Nodes:
    """Convert boosting stages to regression trees.

    With a ``prior``, outputs are rescaled so their mean equals the prior plus their original sum.
    """
    subtrees = []
    for stage, nodes in enumerate(stages):
        values = (
            nodes.stats
            if prior is None
            else prior[nodes.tree] + len(stages) * nodes.stats
        )
        stats = np.column_stack([np.ones(nodes.size), values])
        renumbered = nodes._replace(tree=nodes.tree * len(stages) + stage, stats=stats)
        subtrees.append((renumbered.tree[:models], renumbered))
    return attach_subtrees(
        new_roots(models * len(stages), 2, stages[0].cut.dtype), subtrees
    )
