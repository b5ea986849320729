"""Tree model hyperparameters. Learners are immutable; build parameter grids with ``replace``."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Any, Literal

# Effectively unlimited: a tree of this depth can have a billion leaves.
UNLIMITED_DEPTH = 30
CRITERIA = ("gini", "entropy", "variance")


@dataclass(frozen=True)
class Learner:
    """Hyperparameters for training a tree or tree ensemble.

    Attributes:
        method: Ensemble method: average independent trees or boost them sequentially.
        criterion: 'gini' or 'entropy' for classification, 'variance' for regression.
        max_features: Candidate features per split: a count, 'sqrt', 'third', or ``None`` for all.
        min_leaf: Minimum total weight per leaf. Without boosting, this is a row count.
        bootstrap: Train each tree on rows sampled with replacement.
        random_thresholds: Evaluate one threshold per feature, drawn from its range in the node.
        max_leaves: Maximum leaves per tree. Enables best-first growth, at one data pass per leaf.
        max_bins: Maximum bins per feature, up to 256. Features with more distinct values are
            discretized into this many bins.
    """

    method: Literal["average", "gradient_boosting", "adaboost"] = "average"
    trees: int = 1
    criterion: str = "gini"
    max_depth: int = UNLIMITED_DEPTH
    max_features: int | Literal["sqrt", "third"] | None = None
    min_leaf: float = 1
    bootstrap: bool = False
    random_thresholds: bool = False
    learning_rate: float = 1.0
    max_leaves: int | None = None
    max_bins: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if self.criterion not in CRITERIA:
            raise ValueError(f"criterion must be one of {CRITERIA}")
        if self.trees < 1 or self.max_depth < 1 or self.min_leaf <= 0:
            raise ValueError("trees, max_depth and min_leaf must be positive")
        if (
            not 2 <= self.max_bins <= 256
            or self.max_leaves is not None
            and self.max_leaves < 2
        ):
            raise ValueError(
                "max_bins must be from 2 to 256, and max_leaves at least 2"
            )

    def features_per_split(self, n_features: int) -> int:
        """Resolve ``max_features`` to a count, given ``n_features`` input features."""
        counts = {
            None: n_features,
            "sqrt": math.isqrt(n_features),
            "third": math.ceil(n_features / 3),
        }
        return min(n_features, counts.get(self.max_features, self.max_features))


def decision_tree(criterion: str = "gini", **params: Any) -> Learner:
    """Configure a single decision tree. Use the 'variance' criterion for regression."""
    return Learner(criterion=criterion, **params)


def random_forest(trees: int = 100, criterion: str = "gini", **params: Any) -> Learner:
    """Configure a random forest: bootstrap samples, random features per split (Breiman, 2001)."""
    params.setdefault("max_features", "third" if criterion == "variance" else "sqrt")
    return Learner(trees=trees, criterion=criterion, bootstrap=True, **params)


def extra_trees(trees: int = 100, **params: Any) -> Learner:
    """Configure extra trees: all rows, random features and thresholds (Geurts et al., 2006)."""
    params.setdefault("max_features", "sqrt")
    return Learner(trees=trees, random_thresholds=True, **params)


def gradient_boosting(
    trees: int = 100, max_depth: int = 3, learning_rate: float = 0.1
) -> Learner:
    """Configure boosting with Newton steps on the logistic loss of a 0/1 label (Friedman, 2001)."""
    return Learner(
        "gradient_boosting", trees, "variance", max_depth, learning_rate=learning_rate
    )


def adaboost(
    trees: int = 50,
    criterion: str = "gini",
    max_depth: int = 1,
    learning_rate: float = 1.0,
) -> Learner:
    """Configure SAMME.R for a 0/1 label, reweighting the rows for each tree (Zhu et al., 2009)."""
    return Learner(
        "adaboost",
        trees,
        criterion,
        max_depth,
        min_leaf=1e-6,
        learning_rate=learning_rate,
    )
