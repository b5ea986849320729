"""Streaming sinks that process all available data, stop, and return the output table.

Each sink stores its table and checkpoint under ``output_dir``. Calling it again with the same
directory resumes from the checkpoint, even after a mid-batch failure, without losing or duplicating
rows. Streaming state is stored in RocksDB, so it can exceed executor memory.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from tabulyst.sources.sinks import KeyedTable, read_parquet_or_empty
from tabulyst.support.batches import extend_schema
from tabulyst.support.settings import session_setting

STATE_STORE_SETTINGS = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
    # Each partition has its own state store, which would otherwise preallocate megabytes of disk.
    "rocksdb.allowFAllocate": "false",
}


def append_stream(stream: DataFrame, output_dir: str) -> DataFrame:
    """Append every row of the stream exactly once."""
    writer = stream.writeStream.format("parquet").option("path", f"{output_dir}/table")
    _run_until_complete(stream.sparkSession, writer, output_dir)
    return read_parquet_or_empty(
        stream.sparkSession, f"{output_dir}/table", stream.schema
    )


def upsert_stream(
    stream: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str],
    output_dir: str,
) -> DataFrame:
    """Upsert the latest row per key, ordered by ``version_columns``. Uses no streaming state."""
    table = KeyedTable(f"{output_dir}/table", stream.schema, keys, version_columns)
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: table.upsert(table.current(batch_df))
    )
    _run_until_complete(stream.sparkSession, writer, output_dir)
    table.compact(stream.sparkSession)
    return table.read(stream.sparkSession)


def maintain_aggregate(
    aggregate_df: DataFrame, keys: Sequence[str], output_dir: str
) -> DataFrame:
    """Materialise a streaming aggregate as a table. Each micro-batch writes only updated groups."""
    schema = extend_schema(aggregate_df.schema, "batch_id bigint")
    table = KeyedTable(f"{output_dir}/table", schema, keys, ["batch_id"])

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df.withColumn("batch_id", lit(batch_id).cast("bigint")))

    writer = aggregate_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    _run_until_complete(aggregate_df.sparkSession, writer, output_dir)
    table.compact(aggregate_df.sparkSession)
    return table.read(aggregate_df.sparkSession).drop("batch_id")


def _run_until_complete(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str
) -> None:
    writer = writer.option("checkpointLocation", f"{output_dir}/progress").trigger(
        availableNow=True
    )
    with ExitStack() as stack:
        for name, value in STATE_STORE_SETTINGS.items():
            conf_key = f"spark.sql.streaming.stateStore.{name}"
            stack.enter_context(session_setting(spark, conf_key, value))
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
