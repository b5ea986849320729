"""Tiled joins that compare two tables in blocks of bounded size.

Row pairs are never materialized in Spark. Each task compares a block from each side using a matrix
product and returns only a reduction, such as the nearest neighbors or a sum.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabulyst.support.pairing import store_partitioned_blocks, stream_past
from tabulyst.support.parallel import cogroup_round_robin, get_parallelism
from tabulyst.support.small import collect_bounded, small_frame
from tabulyst.support.storage import checkpoint_and_release

MAX_CELLS = 4096
MAX_TILE_ROWS = 1 << 15
MAX_TILE_BYTES = 64 << 20
MIN_TILE_PAIRS = 1 << 19
SWEEP_LANES = 4


class JoinSide(NamedTuple):
    """A join input: rows with a unique ``id`` and an integer ``cell``, plus row counts per cell."""

    rows: DataFrame
    sizes: Mapping[int, int]

    @property
    def total(self) -> int:
        """The total row count."""
        return sum(self.sizes.values())

    @classmethod
    def counted(cls, df: DataFrame) -> JoinSide:
        """Count the rows per cell of an already materialized DataFrame."""
        return cls(
            df, dict(collect_bounded(df.groupBy("cell").count(), MAX_CELLS, "cells"))
        )

    @classmethod
    def stored(cls, df: DataFrame) -> JoinSide:
        """Checkpoint ``df`` and count its rows per cell."""
        return cls.counted(checkpoint_and_release(df))


def max_rows_per_tile(width: int) -> int:
    """Return the maximum rows per side in a tile, for vectors of ``width`` doubles."""
    return min(MAX_TILE_ROWS, MAX_TILE_BYTES // (8 * max(width, 1)))


def tiled_cell_join(
    left: JoinSide,
    right: JoinSide,
    width: int,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``compare`` per tile, covering every left-right row pair within a cell exactly once.

    Large cells are hash-partitioned by id into a grid of tiles. The right side is split only if it
    exceeds :func:`max_rows_per_tile`. Left rows whose cell has no right rows are still passed.
    """
    spark = left.rows.sparkSession
    num_pairs = sum(
        count * right.sizes.get(cell, 0) for cell, count in left.sizes.items()
    )
    target_pairs = max(num_pairs // (2 * get_parallelism(spark)) + 1, MIN_TILE_PAIRS)
    max_rows = max_rows_per_tile(width)
    plan, num_tiles = [], 0
    for cell in sorted(
        left.sizes, key=lambda c: (-left.sizes[c] * right.sizes.get(c, 0), c)
    ):
        num_left = left.sizes[cell]
        num_right = right.sizes.get(cell, 0)
        right_splits = max(1, math.ceil(num_right / max_rows))
        left_splits = math.ceil(
            max(num_left / max_rows, num_left * num_right / right_splits / target_pairs)
        )
        plan.append((cell, num_tiles, left_splits, right_splits))
        num_tiles += left_splits * right_splits

    def assign_tiles(df: DataFrame, splits_col: str, replicas_col: str) -> DataFrame:
        plan_df = small_frame(
            spark, plan, "cell int, _first int, _down int, _across int"
        )
        replicated = df.join(broadcast(plan_df), "cell").select(
            "*",
            pmod(F.hash("id"), col(splits_col)).alias(f"{splits_col}_at"),
            explode(sequence(lit(0), col(replicas_col) - 1)).alias(
                f"{replicas_col}_at"
            ),
        )
        tile_id = col("_first") + col("_down_at") * col("_across") + col("_across_at")
        return replicated.select(tile_id.alias("tile"), *df.columns)

    empty_result = to_arrow_schema(schema).empty_table()

    def compare_tile(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        return (
            compare(left_block, right_block).cast(empty_result.schema)
            if left_block.num_rows
            else empty_result
        )

    left_df = assign_tiles(left.rows, "_down", "_across")
    right_df = assign_tiles(right.rows, "_across", "_down")
    return cogroup_round_robin(left_df, right_df, "tile", num_tiles).applyInArrow(
        compare_tile, schema
    )


def tiled_cross_join(
    left: JoinSide,
    right: JoinSide,
    block_size: int,
    compare: Callable[[pa.Table, Iterator[pa.Table]], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Compare every left row with every right row exactly once, ignoring cells.

    ``compare`` receives about ``block_size`` left rows and one of ``SWEEP_LANES`` shards of the
    right side, streamed in blocks of that size. Unlike :func:`tiled_cell_join`, this stores each
    row only once, regardless of the number of tiles.
    """
    spark = left.rows.sparkSession
    arrow_schema = to_arrow_schema(schema)

    def store_blocks(side: JoinSide, min_blocks: int) -> DataFrame:
        num_blocks = max(min_blocks, math.ceil(side.total / block_size))
        block_id = pmod(xxhash64("id"), num_blocks)
        return store_partitioned_blocks(
            side.rows,
            block_id,
            num_blocks,
            lambda batches: pa.Table.from_batches(list(batches)),
        )

    def compare_blocks(
        left_block: pa.Table, right_blocks: Iterator[pa.Table]
    ) -> list[pa.RecordBatch]:
        return compare(left_block, right_blocks).cast(arrow_schema).to_batches()

    left_df = store_blocks(left, math.ceil(get_parallelism(spark) / SWEEP_LANES))
    right_df = store_blocks(right, SWEEP_LANES)
    return stream_past(left_df, right_df, compare_blocks, schema, SWEEP_LANES)
