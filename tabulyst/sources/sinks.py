"""Parquet sinks that are crash-safe and safe to rerun. Existing data is never overwritten."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from tabulyst.operators.ordering import tail
from tabulyst.support.parallel import run_concurrently
from tabulyst.support.small import small_frame
from tabulyst.support.storage import new_output_path

logger = logging.getLogger(__name__)

RUN_LOG = "finished-runs"
RUN_LOG_SCHEMA = "run string"
MAX_CHANGES_PER_KEY = 0.25


@contextmanager
def new_run(spark: SparkSession, output_dir: str) -> Iterator[str]:
    """Yield a new run path under ``output_dir`` and commit it to the run log on success."""
    run_id = f"run-{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    yield f"{output_dir}/{run_id}"
    small_frame(spark, [(run_id,)], RUN_LOG_SCHEMA).write.parquet(
        f"{output_dir}/{RUN_LOG}", "append"
    )


def get_latest_run(spark: SparkSession, output_dir: str) -> str | None:
    """Return the path of the latest committed run in ``output_dir``, or ``None``."""
    run_log = read_parquet_or_empty(spark, f"{output_dir}/{RUN_LOG}", RUN_LOG_SCHEMA)
    latest = run_log.orderBy(desc("run")).first()
    return f"{output_dir}/{latest.run}" if latest else None


def publish_tables(
    tables: Mapping[str, DataFrame], output_dir: str | None = None
) -> dict[str, DataFrame]:
    """Write a job's tables concurrently in one :func:`new_run`, then read them back.

    ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    spark = next(iter(tables.values())).sparkSession
    with new_run(spark, output_dir or new_output_path(spark, "output")) as run_dir:
        writes = [
            partial(table.write.parquet, f"{run_dir}/{name}")
            for name, table in tables.items()
        ]
        run_concurrently(spark, writes)
    logger.info("Wrote %s to %s", ", ".join(tables), run_dir)
    return {
        name: spark.read.schema(table.schema).parquet(f"{run_dir}/{name}")
        for name, table in tables.items()
    }


def read_published_table(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a table from the latest committed run in ``output_dir``, ignoring incomplete runs."""
    run_dir = get_latest_run(spark, output_dir)
    if run_dir is None:
        raise FileNotFoundError(f"no finished run in {output_dir}")
    return spark.read.parquet(f"{run_dir}/{name}")


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return small_frame(spark, [], schema)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read Parquet table that keeps the row with the highest ``version`` per key.

    Upserts are append-only, so their cost depends on the batch size rather than the table size.
    They are idempotent and order-independent because :meth:`read` deduplicates by key.
    :meth:`compact` writes the latest rows to a new generation, which becomes visible once it is
    committed to the run log. Concurrent writers are not supported, and the table's owner is
    responsible for deleting old generations.
    """

    path: str
    schema: StructType | str
    keys: Sequence[str]
    version: Sequence[str]

    def upsert(self, df: DataFrame) -> None:
        """Insert new keys, and update existing keys where the incoming row is newer."""
        df.write.parquet(f"{self._generation(df.sparkSession)}/changes", mode="append")

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row for each key."""
        base, changes = self._stored(spark)
        return self.current(base.union(changes)) if changes.inputFiles() else base

    def current(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` by key, keeping the highest version. Null versions sort lowest."""
        return tail(df, 1, self.version, by=self.keys).drop("place")

    def compact(self, spark: SparkSession) -> None:
        """Rewrite the table to one row per key if the changes exceed the compaction threshold."""
        base, changes = self._stored(spark)
        if changes.count() > MAX_CHANGES_PER_KEY * base.count():
            with new_run(spark, self.path) as generation_dir:
                self.current(base.union(changes)).write.parquet(
                    f"{generation_dir}/base"
                )

    def _generation(self, spark: SparkSession) -> str:
        return get_latest_run(spark, self.path) or f"{self.path}/first"

    def _stored(self, spark: SparkSession) -> list[DataFrame]:
        generation_dir = self._generation(spark)
        return [
            read_parquet_or_empty(spark, f"{generation_dir}/{subdir}", self.schema)
            for subdir in ("base", "changes")
        ]
