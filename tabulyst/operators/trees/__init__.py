"""Decision trees, random forests, extra trees and boosting, with batched multi-model training.

MLlib has no extra trees or AdaBoost, keeps a whole forest in one process, and rescans the data
for every fold and candidate. Here, all trees in a hyperparameter search share their data passes:

1. Features are binned into bytes once, using a sketch of all rows (:mod:`.thresholds`). Extra trees
   keep the raw values and sample thresholds from each node's value range.
2. Large nodes are split using histograms aggregated by Spark, one level per pass (:mod:`.tops`).
3. Once a node's rows fit in a single task, they are shuffled to a task that grows the remaining
   subtree locally (:mod:`.branches`).
4. A model whose measured size is small enough is broadcast for scoring. Larger models stay in
   DataFrames, and rows are shuffled to the subtrees they reach (:mod:`.voting`).

Steps 2 and 3 follow Panda et al., "PLANET: Massively Parallel Learning of Tree Ensembles" (2009).
"""

from tabulyst.operators.trees.ensemble import TreeEnsemble
from tabulyst.operators.trees.fitting import Candidates, fit, fit_candidates, fit_on
from tabulyst.operators.trees.inspection import (
    feature_importance,
    forest_nodes,
    tree_nodes,
)
from tabulyst.operators.trees.learners import (
    UNLIMITED_DEPTH,
    Learner,
    adaboost,
    decision_tree,
    extra_trees,
    gradient_boosting,
    random_forest,
)
from tabulyst.operators.trees.training_set import Task, TrainingSet

__all__ = [
    "UNLIMITED_DEPTH",
    "Candidates",
    "Learner",
    "Task",
    "TrainingSet",
    "TreeEnsemble",
    "adaboost",
    "decision_tree",
    "extra_trees",
    "feature_importance",
    "fit",
    "fit_candidates",
    "fit_on",
    "forest_nodes",
    "gradient_boosting",
    "random_forest",
    "tree_nodes",
]
