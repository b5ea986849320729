"""Dense linear algebra on Arrow batches, and aggregation of array-valued summaries.

Scalar SQL aggregates are too slow for summaries such as a 784 x 784 scatter matrix. Instead, each
task summarises its batches with NumPy, and Spark merges the partial results.
"""

from __future__ import annotations

import operator
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import BinaryType, StructField, StructType

from tabulyst.support.parallel import get_parallelism
from tabulyst.support.storage import checkpoint

MAX_COLLECTED_BYTES = 64 << 20
MAX_COLLECTED_PARTIALS = 256
MERGE_FAN_IN = 32
BLOCK_BYTES = 32 << 20
# Limit the row count too, since each pass holds several values per row regardless of row width.
BLOCK_ROWS = 30_000

PAYLOAD_SCHEMA = StructType([StructField("payload", BinaryType())])


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, skip_incomplete: bool = False
) -> np.ndarray:
    """Convert an array column to a float64 matrix with one row per vector.

    Null vectors and vectors with null or non-finite entries raise an error, or are dropped if
    ``skip_incomplete`` is set.
    """
    non_null = vectors.drop_null()
    values = to_numpy(pc.list_flatten(non_null)).astype(np.float64, copy=False)
    matrix = values.reshape(len(non_null), get_common_length(non_null))
    is_complete = np.isfinite(matrix).all(axis=1)
    if is_complete.sum() == len(vectors):
        return matrix
    if not skip_incomplete:
        raise ValueError("feature vectors must be complete and finite")
    return matrix[is_complete]


def get_common_length(vectors: pa.Array | pa.ChunkedArray) -> int:
    """Return the length of a column's arrays, or 0 if there are none. Raise if lengths differ."""
    lengths = pc.min_max(pc.list_value_length(vectors)).as_py()
    if lengths["min"] != lengths["max"]:
        raise ValueError("feature vectors must all have the same length")
    return lengths["max"] or 0


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an array column with one array per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def group_to_lists(rows: pa.Table, key: str) -> pa.Table:
    """Group by ``key`` and collect each remaining column into a list, preserving row order."""
    keys = pc.unique(rows[key])
    group_ids = to_numpy(pc.index_in(rows[key], keys))
    values = rows.drop_columns(key).take(np.argsort(group_ids, kind="stable"))
    offsets = np.append(0, np.bincount(group_ids).cumsum()).astype(np.int32)
    list_columns = (
        pa.ListArray.from_arrays(offsets, column.combine_chunks())
        for column in values.columns
    )
    return pa.table([keys, *list_columns], [key, *values.column_names])


def explode_lists(table: pa.Table, key: str) -> pa.Table:
    """Explode list columns back into rows, reversing :func:`group_to_lists`."""
    values = table.drop_columns(key)
    parent_indices = np.arange(len(table)).repeat(
        to_numpy(pc.list_value_length(values[0]))
    )
    columns = [table[key].take(parent_indices), *map(pc.list_flatten, values.columns)]
    return pa.table(columns, [key, *values.column_names])


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a scalar column to a NumPy array."""
    return column.to_numpy(zero_copy_only=False)


def extend_schema(schema: StructType, columns_ddl: str) -> StructType:
    """Return ``schema`` with its fields made nullable and the ``columns_ddl`` columns appended."""
    base_fields = [StructField(field.name, field.dataType) for field in schema]
    return StructType(base_fields + StructType.fromDDL(columns_ddl).fields)


def dump(value: Any) -> bytes:
    """Serialise arrays, or plain containers of them, for a binary column."""
    return pickle.dumps(value, pickle.HIGHEST_PROTOCOL)


def load(payloads: pa.Array | pa.ChunkedArray) -> Iterator[Any]:
    """Deserialise the values of a binary column written with :func:`dump`."""
    return (pickle.loads(payload.as_buffer()) for payload in payloads)


def aggregate_batches(
    df: DataFrame,
    summarise: Callable[[pa.RecordBatch], Any],
    combine: Callable[[Any, Any], Any] = operator.add,
    *,
    summary_bytes: int,
) -> Any:
    """Summarise each batch of ``df`` and merge the results. Return ``None`` if ``df`` is empty.

    ``summary_bytes`` is the size of one summary, which must not grow with the number of rows.
    """

    def summarise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Any]:
        return (summarise(batch) for batch in batches if batch.num_rows)

    partials = df.mapInArrow(
        lambda batches: _reduce_to_payload(summarise_batches(batches), combine),
        PAYLOAD_SCHEMA,
    )
    num_partitions = max(1, get_parallelism(df.sparkSession) // 4)
    return _tree_reduce(
        _merge_partials(partials, num_partitions, combine),
        num_partitions,
        combine,
        summary_bytes,
    )


@dataclass(frozen=True)
class BlockDataset:
    """A table packed into NumPy blocks and checkpointed for iterative model fitting."""

    frame: DataFrame
    partitions: int

    @classmethod
    def pack(cls, df: DataFrame, to_block: Callable[[pa.Table], Any]) -> BlockDataset:
        """Pack rows into blocks of about ``BLOCK_ROWS`` or ``BLOCK_BYTES``, whichever is smaller."""

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _serialize_payload(to_block(table))
                for table in _coalesce_batches(batches)
            )

        blocks_df = checkpoint(df.mapInArrow(pack_partition, PAYLOAD_SCHEMA))
        return cls(blocks_df, blocks_df.rdd.getNumPartitions())

    def map(self, func: Callable[[Any], Any]) -> BlockDataset:
        """Apply ``func`` to every block and checkpoint the result as a new dataset."""

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _serialize_payload(func(block))
                for block in _deserialize_payloads(batches)
            )

        blocks_df = checkpoint(self.frame.mapInArrow(map_partition, PAYLOAD_SCHEMA))
        return BlockDataset(blocks_df, self.partitions)

    def aggregate(
        self,
        summarise: Callable[[Any], Any],
        combine: Callable[[Any, Any], Any] = operator.add,
        *,
        summary_bytes: int,
        collected_bytes: int = MAX_COLLECTED_BYTES,
    ) -> Any:
        """Summarise each block and merge the results, like :func:`aggregate_batches`.

        Partial results are merged on the executors until they fit in ``collected_bytes`` or only
        one remains.
        """
        partials = self.frame.mapInArrow(
            lambda batches: _reduce_to_payload(
                map(summarise, _deserialize_payloads(batches)), combine
            ),
            PAYLOAD_SCHEMA,
        )
        return _tree_reduce(
            partials, self.partitions, combine, summary_bytes, collected_bytes
        )

    def coalesce(self, num_partitions: int) -> BlockDataset:
        """Coalesce the blocks into at most ``num_partitions`` partitions."""
        return BlockDataset(
            self.frame.coalesce(num_partitions), min(num_partitions, self.partitions)
        )

    @contextmanager
    def cached(self) -> Iterator[BlockDataset]:
        """Cache the blocks within the context. Lost partitions are reloaded from the checkpoint."""
        self.frame.persist()
        try:
            yield self
        finally:
            self.frame.unpersist()


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        if batch.num_rows:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
        if buffered_bytes >= BLOCK_BYTES or sum(map(len, buffer)) >= BLOCK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _serialize_payload(value: Any) -> pa.RecordBatch:
    return pa.record_batch({"payload": pa.array([dump(value)], pa.binary())})


def _deserialize_payloads(batches: Iterable[pa.RecordBatch]) -> Iterator[Any]:
    for batch in batches:
        yield from load(batch["payload"])


def _reduce_to_payload(
    values: Iterator[Any], combine: Callable
) -> Iterator[pa.RecordBatch]:
    first = next(values, None)
    if first is not None:
        yield _serialize_payload(reduce(combine, values, first))


def _merge_partials(
    partials: DataFrame, num_partitions: int, combine: Callable
) -> DataFrame:
    """Merge partial results in partition order, so floating-point sums are deterministic."""
    repartitioned_df = partials.withColumn(
        "task", spark_partition_id()
    ).repartitionById(num_partitions, "task")
    return repartitioned_df.sortWithinPartitions("task").mapInArrow(
        lambda batches: _reduce_to_payload(_deserialize_payloads(batches), combine),
        PAYLOAD_SCHEMA,
    )


def _tree_reduce(
    partials: DataFrame,
    num_partials: int,
    combine: Callable,
    summary_bytes: int,
    collected_bytes: int = MAX_COLLECTED_BYTES,
) -> Any:
    """Merge partial results on the executors until few enough remain to reduce on the driver."""
    max_partials = max(
        1, min(MAX_COLLECTED_PARTIALS, collected_bytes // max(summary_bytes, 1))
    )
    while num_partials > max_partials:
        num_partials = max(max_partials, num_partials // MERGE_FAN_IN)
        partials = _merge_partials(partials, num_partials, combine)
    values = list(load(partials.toArrow()["payload"]))
    return reduce(combine, values) if values else None
