"""Structured Streaming from Parquet directories into fault-tolerant table sinks."""

from tabulyst.streaming.distinct import distinct_rows
from tabulyst.streaming.files import file_stream, replay
from tabulyst.streaming.sinks import append_stream, maintain_aggregate, upsert_stream

__all__ = [
    "append_stream",
    "distinct_rows",
    "file_stream",
    "maintain_aggregate",
    "replay",
    "upsert_stream",
]
