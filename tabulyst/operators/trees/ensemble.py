"""Fitted tree ensembles and DataFrame scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_position, col, exp, greatest, lit

from tabulyst.functions.columns import quote
from tabulyst.functions.numeric import integer_divide
from tabulyst.operators.trees.branches import DistributedTreeGroup
from tabulyst.operators.trees.learners import Learner
from tabulyst.operators.trees.nodes import Nodes
from tabulyst.operators.trees.training_set import Edges, Task, membership_flags
from tabulyst.operators.trees.voting import (
    EnsembleMetadata,
    broadcast_votes,
    routed_votes,
)


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """Fitted trees, ordered by training subset.

    Each variant uses the first ``variant.trees`` trees of a subset, truncated to its ``max_depth``.
    """

    task: Task
    width: int
    edges: Edges
    variants: tuple[Learner, ...]
    subsets: int
    trees: Nodes | list[DistributedTreeGroup]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column and, for classification, a ``score`` column.

        For binary labels, ``score`` is the probability of label 1, which is predicted above 0.5.
        For multiclass labels, it is the probability of the predicted class.
        """
        if self.subsets > 1 or len(self.variants) > 1:
            raise ValueError("this ensemble holds several models; use transform_all")
        return self.transform_all(df).drop("subset", "variant")

    def transform_all(
        self, df: DataFrame, subset_filters: Sequence[Column] | None = None
    ) -> DataFrame:
        """Score each row once per ``subset`` and ``variant``.

        ``subset_filters`` has one predicate per subset, selecting the rows its models should score.
        """
        flags = membership_flags(subset_filters or [lit(True)] * self.subsets)
        metadata = EnsembleMetadata(
            self.edges, self.variants, self.subsets, self.task.classes
        )
        compute_votes = (
            routed_votes if isinstance(self.trees, list) else broadcast_votes
        )
        variant = (col("_output") % len(self.variants)).cast("int")
        num_trees = lit([learner.trees for learner in self.variants])[variant]
        return compute_votes(
            df, self.task.vector(), flags, metadata, self.trees
        ).select(
            *map(quote, df.columns),
            integer_divide("_output", len(self.variants)).cast("int").alias("subset"),
            variant.alias("variant"),
            *self._decision([col(name) / num_trees for name in metadata.vote_columns]),
        )

    def _decision(self, mean_votes: list[Column]) -> list[Column]:
        if not self.task.classes:
            return [mean_votes[0].alias("prediction")]
        if self.task.classes > 2:
            score = greatest(*mean_votes)
            prediction = array_position(array(*mean_votes), score) - 1
        else:
            is_boosted = self.variants[0].method != "average"
            score = 1 / (1 + exp(-mean_votes[0])) if is_boosted else mean_votes[0]
            prediction = score > 0.5
        return [prediction.cast("int").alias("prediction"), score.alias("score")]
