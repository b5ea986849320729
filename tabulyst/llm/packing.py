"""Pack tokenised documents into training sequences, splitting only those that exceed the capacity.

Spark computes a histogram of piece lengths, and a packing plan is fitted to that histogram. The
pieces of each length are then assigned to the plan's slots by rank. Packing is therefore global,
but no data that scales with the corpus is collected or broadcast.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    ceil,
    coalesce,
    collect_list,
    concat,
    desc,
    expr,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    when,
)

from tabulyst.functions.columns import ColumnOrName, col
from tabulyst.llm.packing_plan import PackingPattern, plan_patterns
from tabulyst.llm.tokens import ID_TYPE
from tabulyst.operators.ordering import with_position
from tabulyst.support.small import small_frame
from tabulyst.support.storage import checkpoint

MAX_PLANNED_LENGTHS = 1024

SLOT_SCHEMA = (
    "size int, first bigint, last bigint, first_sequence bigint, per_sequence int"
)


def split_into_pieces(
    docs: DataFrame,
    ids: ColumnOrName,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
) -> DataFrame:
    """Append ``end_id`` to each row's packed ``ids`` and split those longer than ``capacity``.

    Returns the id column, a zero-based ``piece`` index, ``start``, ``length`` and the piece's
    ``ids``. Only the first piece can be shorter than the capacity, which maximises the context at
    the end of a document. Null or empty ``ids`` produce one piece containing only ``end_id``. Rows
    with null or duplicate document ids are split normally. All other columns are dropped.
    """
    id_bytes = ID_TYPE.itemsize
    end_token = lit(np.array(end_id, ID_TYPE).tobytes())
    terminated_ids = concat(coalesce(col(ids), lit(b"")), end_token)
    num_tokens = (octet_length("ids") / id_bytes).cast("bigint")
    shortfall = pmod(-num_tokens, capacity)

    def build_piece(index: Column) -> Column:
        stop = (index + 1).cast("bigint") * capacity - shortfall
        start = greatest(stop - capacity, lit(0))
        piece_ids = F.col("ids").substr(start * id_bytes + 1, (stop - start) * id_bytes)
        fields = {
            "piece": index,
            "start": start,
            "length": stop - start,
            "ids": piece_ids,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    indices = sequence(lit(0), ((num_tokens - 1) / capacity).cast("int"))
    df = docs.select(col(id_column).alias("id"), terminated_ids.alias("ids"))
    return df.select(
        F.col("id").alias(id_column), inline(transform(indices, build_piece))
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, id_column: str = "doc_id"
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    ``length`` must be between 1 and ``capacity``. Pieces of equal length are assigned in order of
    id and ``piece``, and each duplicate row gets its own slot. Empty input produces empty output.
    Existing ``sequence_id`` and ``offset`` columns are replaced; all others are preserved. For
    capacities above 1,024, lengths are bucketed in steps of ``capacity / 1024`` tokens.
    """
    bucket_width = math.ceil(capacity / MAX_PLANNED_LENGTHS)
    max_size = capacity // bucket_width
    size = least(ceil(F.col("length") / bucket_width), lit(max_size)).cast("int")
    valid_size = when(F.col("length").between(1, capacity), size).alias("size")
    bucketed = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("row"), valid_size
    )
    bucketed = checkpoint(bucketed)
    counts = dict(bucketed.groupBy("size").count().collect())
    if None in counts:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    plan = plan_patterns(
        np.array([counts.get(size, 0) for size in range(max_size + 1)])
    )
    slots = small_frame(pieces.sparkSession, _iter_slots(plan), SLOT_SCHEMA)

    sort_keys = ["size", F.col("row")[id_column], F.col("row.piece")]
    ranked = with_position(bucketed, sort_keys).join(broadcast(slots), "size")
    assigned = ranked.filter("position BETWEEN first AND last").withColumn(
        "sequence_id", expr("first_sequence + (position - first) div per_sequence")
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("position"))
    offset = F.sum("row.length").over(sequence_window) - F.col("row.length")
    return assigned.select("row.*", "sequence_id", offset.alias("offset"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and piece ``offsets``."""
    parts = array_sort(collect_list(struct("offset", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _iter_slots(plan: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the range of piece positions assigned to each size in each pattern, ordered by size."""
    first_sequences = np.cumsum([0, *(pattern.repeats for pattern in plan)]).tolist()
    allocations = sorted(
        (size, first_sequence, per_sequence, pattern.repeats)
        for pattern, first_sequence in zip(plan, first_sequences)
        for size, per_sequence in Counter(pattern.lengths).items()
    )
    position = 0
    for size, first_sequence, per_sequence, repeats in allocations:
        yield size, position, position + per_sequence * repeats - 1, first_sequence, per_sequence
        position += per_sequence * repeats
