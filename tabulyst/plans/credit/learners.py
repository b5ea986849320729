"""Model configurations and hyperparameter search spaces shared by the credit jobs."""

from __future__ import annotations

from tabulyst.operators import trees
from tabulyst.operators.tuning import grid, random_draws
from tabulyst.plans.credit.accounts import FEATURES

SEED = 123
TEST_FRACTION = 0.2
THRESHOLDS = (0.1, 0.3, 0.5, 0.7, 0.9)
TASK = trees.Task("account_id", FEATURES, "label")

CRITERIA = ("gini", "entropy")
ENSEMBLE_TREES = 50
# A tree of this depth has at most 16 leaves.
SMALL_FOREST_DEPTH = 4

DECISION_TREES = {
    criterion: trees.decision_tree(criterion, max_depth=5) for criterion in CRITERIA
}
ENSEMBLES = {
    "random_forest": trees.random_forest(
        ENSEMBLE_TREES, max_depth=SMALL_FOREST_DEPTH, seed=SEED
    ),
    "adaboost": trees.adaboost(
        ENSEMBLE_TREES, "entropy", max_depth=5, learning_rate=0.5
    ),
    "extra_trees": trees.extra_trees(ENSEMBLE_TREES, seed=SEED),
    "gradient_boosting": trees.gradient_boosting(
        ENSEMBLE_TREES, max_depth=3, learning_rate=0.1
    ),
}

BEST_FIRST_FOREST = trees.random_forest(ENSEMBLE_TREES, max_leaves=16, seed=SEED)

FOREST_SIZES = grid(trees.random_forest(seed=SEED), trees=(4, 5, 10, 20, 50))
NEIGHBOR_COUNTS = (3, 5, 10, 20)
TREE_GRID = grid(trees.decision_tree(), criterion=CRITERIA, max_depth=range(1, 16))
TREE_RANDOM_CANDIDATES = random_draws(
    trees.decision_tree(seed=SEED),
    {
        "criterion": CRITERIA,
        "max_depth": (3, trees.UNLIMITED_DEPTH),
        "max_features": range(1, 9),
        "min_leaf": range(1, 9),
    },
    draws=10,
    seed=SEED,
)
FOLDS = 5
GRID_FOLDS = 10
