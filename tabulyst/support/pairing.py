"""Block nested loop joins that avoid copying either table for every pair of blocks.

A shuffle writes a row once for each task that needs it, which can exhaust disk space when most
tasks need most rows. Here both sides are stored only once. Each task holds one block in memory and
streams one partition of the other table, one serialised piece at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, when
from pyspark.sql.types import StructType

from tabulyst.support.batches import dump, load
from tabulyst.support.storage import checkpoint_and_release


def store_partitioned_blocks(
    df: DataFrame,
    block_id: Column,
    blocks: int,
    to_block: Callable[[Iterator[pa.RecordBatch]], Any],
) -> DataFrame:
    """Partition by ``block_id`` in ``[0, blocks)`` and checkpoint each partition as one block."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        non_empty = (batch for batch in batches if batch.num_rows)
        if (first_batch := next(non_empty, None)) is not None:
            yield pa.record_batch(
                {"block": [dump(to_block(chain([first_batch], non_empty)))]}
            )

    repartitioned_df = df.repartitionById(blocks, block_id.cast("int"))
    return checkpoint_and_release(
        repartitioned_df.mapInArrow(pack_partition, "block binary")
    )


def stream_past(
    blocks: DataFrame,
    pieces: DataFrame,
    visit: Callable[[Any, Iterator[Any]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
    lanes: int,
) -> DataFrame:
    """Cross join ``blocks`` with ``pieces``, calling ``visit`` per block and partition of pieces.

    ``blocks`` comes from :func:`store_partitioned_blocks`. ``pieces`` is a materialised table whose
    only column was written with ``dump``, and is coalesced to at most ``lanes`` partitions. Each
    (block, piece) pair is processed exactly once, in no guaranteed order.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            piece_iter = (
                piece
                for batch in chain([first_batch], batches)
                for piece in load(batch["piece"])
            )
            yield from visit(next(load(first_batch["block"])), piece_iter)

    # Spark buffers the right side of a Cartesian product and streams the left.
    pairs = (
        pieces.toDF("piece")
        .coalesce(lanes)
        .crossJoin(blocks.hint("shuffle_replicate_nl"))
    )
    is_first_in_partition = monotonically_increasing_id() % (1 << 33) == 0
    input_df = pairs.select(
        when(is_first_in_partition, col("block")).alias("block"), "piece"
    )
    return input_df.mapInArrow(process_partition, schema)


def map_groups_streaming(
    df: DataFrame,
    num_partitions: int,
    visit: Callable[[int, Iterator[pa.Scalar]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Call ``visit`` with each integer ``address`` and its ``payload`` values, sorted by ``turn``.

    Values are streamed one batch at a time, so a group does not need to fit in memory.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in batches for row in zip(batch["address"], batch["payload"])
        )
        for group_key, group in groupby(rows, key=lambda row: row[0].as_py()):
            yield from visit(group_key, (payload for _, payload in group))

    repartitioned_df = df.repartitionById(
        num_partitions, "address"
    ).sortWithinPartitions("address", "turn")
    return repartitioned_df.mapInArrow(process_partition, schema)
