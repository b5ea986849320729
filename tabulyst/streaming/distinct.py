"""Streaming deduplication."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def distinct_rows(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream without a watermark. State grows with the number of distinct rows.

    Streaming ``dropDuplicates`` shuffles every row, so a heavily duplicated row would cause skew.
    To avoid this, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(table.column_names, False).aggregate(
                []
            ).to_batches()

    return stream.mapInArrow(
        deduplicate_batches, stream.schema.toNullable()
    ).dropDuplicates()
