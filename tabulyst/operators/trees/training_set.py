"""Training data stored as blocks of arrays, with subset membership flags for each row."""

from __future__ import annotations

import threading
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, lit

from tabulyst.functions.columns import col
from tabulyst.functions.randomness import random_key
from tabulyst.operators.features import assemble_vector
from tabulyst.operators.trees.thresholds import bin_edges
from tabulyst.support.batches import BlockDataset, to_matrix, to_numpy
from tabulyst.support.parallel import ensure_min_partitions
from tabulyst.support.vectors import get_count_and_dimension, downcast_lossless

# Rows in columnar form: a random ``key``, the ``label``, a ``member`` subset bitmask, and ``bins``.
Block = dict[str, np.ndarray]
# Bin edges for each feature. ``None`` means raw values are used without binning.
Edges = list[np.ndarray] | None


@dataclass(frozen=True)
class Task:
    """Specification of a supervised learning task.

    Attributes:
        id_column: A unique ID. It seeds resampling, so models do not depend on the row order.
        features: The name of an array column, or a tuple of numeric columns; none may be null.
        label: A column of zero-based class indices, or of numeric targets for regression.
        classes: The number of classes; 0 for regression.
    """

    id_column: str
    features: str | tuple[str, ...]
    label: str
    classes: int = 2

    def vector(self) -> Column:
        """Return the features as a single array column."""
        return (
            col(self.features)
            if isinstance(self.features, str)
            else assemble_vector(self.features)
        )


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """Checkpointed blocks of rows with ``width`` features, reusable across model fits.

    One model is trained on each of the ``subsets``, such as the training split of each fold.
    """

    task: Task
    blocks: BlockDataset
    rows: int
    width: int
    subsets: tuple[int, ...]
    edges: Edges = None
    _binned: dict[int, tuple[Edges, BlockDataset]] = field(default_factory=dict)
    _lock: threading.Lock = field(default_factory=threading.Lock)

    @classmethod
    def prepare(
        cls, df: DataFrame, task: Task, subsets: Sequence[Column] | None = None
    ) -> TrainingSet:
        """Pack ``df`` into blocks. Each condition in ``subsets`` selects the rows for one model."""
        subsets = subsets or [lit(True)]
        training_df = df.select(
            random_key(lit("tree"), task.id_column, seed=0).alias("key"),
            col(task.label).cast("double").alias("label"),
            membership_flags(subsets).alias("member"),
            task.vector().alias("features"),
        )
        num_rows, num_features = get_count_and_dimension(training_df, "features")
        # Treat an empty feature vector as a single constant feature.
        num_classes = task.classes
        num_features = max(num_features, 1)

        def to_block(table: pa.Table) -> Block:
            labels = to_numpy(table["label"])
            if not (
                np.isin(labels, range(num_classes))
                if num_classes
                else np.isfinite(labels)
            ).all():
                raise ValueError(
                    "labels must be finite, and classes must be numbered from 0"
                )
            block = bin_rows(table["features"], table["member"], None)
            return {**block, "key": to_numpy(table["key"]), "label": labels}

        blocks = BlockDataset.pack(ensure_min_partitions(training_df), to_block)
        return cls(task, blocks, num_rows, num_features, tuple(range(len(subsets))))

    @property
    def bin_bits(self) -> int:
        """Bits per histogram bin index. Raw values need one bit, for the side of the threshold."""
        return 1 if self.edges is None else max(map(len, self.edges)).bit_length()

    def binned(self, max_bins: int) -> TrainingSet:
        """Return the training set binned to one byte per feature, cached per ``max_bins``."""
        with self._lock:
            if max_bins not in self._binned:
                computed_edges = bin_edges(self.blocks, self.width, max_bins)
                binned_blocks = self.blocks.map(
                    lambda block: {
                        **block,
                        "bins": _bin_features(block["bins"], computed_edges),
                    }
                )
                self._binned[max_bins] = computed_edges, binned_blocks
        edges, blocks = self._binned[max_bins]
        return replace(self, edges=edges, blocks=blocks)

    def only(self, subsets: Iterable[int]) -> TrainingSet:
        """Return a copy that shares the data but trains only on the given prepared subsets."""
        return replace(self, subsets=tuple(subsets))


def membership_flags(subsets: Sequence[Column]) -> Column:
    """Return an array column with one boolean membership flag per subset."""
    return array(*(coalesce(condition, lit(False)) for condition in subsets))


def bin_rows(features: pa.Array, membership: pa.Array, edges: Edges) -> Block:
    """Build a batch's ``bins`` and ``member`` bitmask. Bin ``b`` holds values up to edge ``b``."""
    matrix = to_matrix(features)
    if edges is None:
        bins = downcast_lossless(
            matrix if matrix.shape[1] else np.zeros((len(matrix), 1))
        )
        bins = np.asfortranarray(bins)
    else:
        bins = _bin_features(matrix, edges)
    return {
        "bins": bins,
        "member": np.packbits(to_matrix(membership) > 0, axis=1, bitorder="little"),
    }


def take_rows(bins: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Select rows from a column-major matrix, preserving its memory layout."""
    return bins.T.take(row_indices, axis=1).T


def stack_rows(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate the rows of several arrays into one column-major array."""
    return np.asfortranarray(np.concatenate(arrays))


def subset_row_indices(block: Block, subset: int) -> np.ndarray:
    """Return the indices of the rows in ``block`` that belong to ``subset``."""
    return np.flatnonzero(block["member"][:, subset // 8] & (1 << subset % 8) > 0)


def _bin_features(matrix: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    bins = np.zeros((len(matrix), len(edges)), np.uint8, order="F")
    for feature, feature_edges in enumerate(edges):
        if len(feature_edges):
            bins[:, feature] = np.searchsorted(feature_edges, matrix[:, feature])
    return bins
