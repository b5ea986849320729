"""Remove boilerplate lines using an incremental index of line hashes.

The index is a list of immutable runs: Parquet tables of hash and document count, bucketed and
sorted by hash. A sort-merge anti join drops the known frequent hashes from each new batch, and the
remainder is written as a level-0 run. When a level reaches ``fan_in`` runs, they are compacted into
one run at the next level, so the run count is logarithmic in the number of batches. All runs use
the same bucketing, so Spark merges them without another shuffle.

A line's key is the line with leading and trailing ASCII whitespace stripped and A-Z lowercased.
Blank lines have no key and are never removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    collect_set,
    count,
    desc,
    inline_outer,
    lit,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tabulyst.functions.columns import col
from tabulyst.llm.frames import unique_column_name
from tabulyst.llm.texts import map_slices, text_or_empty
from tabulyst.support.parallel import get_parallelism
from tabulyst.support.small import small_frame
from tabulyst.support.storage import checkpoint, new_scratch_path

LINES_PER_BUCKET = 2_000_000
MAX_BUCKETS = 100_000

RUN_SCHEMA = "key binary, documents bigint"
LINES_TYPE = "array<struct<key: binary, number: int, first: boolean>>"
MANIFEST_SCHEMA = (
    "buckets int, min_documents int, fan_in int, "
    "runs array<struct<level: int, name: string>>, batches int"
)


class SortedRun(NamedTuple):
    """A sorted run stored in subfolder ``name`` that has been compacted ``level`` times."""

    level: int
    name: str


def drop_frequent_lines(
    docs: DataFrame,
    min_documents: int = 10,
    batches: int = 4,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove lines whose key appears in at least ``min_documents`` documents.

    The corpus is added to a scratch index in ``batches`` batches; the batch count does not affect
    the result. See :meth:`LineIndex.strip` for the output rows, columns and edge cases.
    """
    spark = docs.sparkSession
    hashed_df = checkpoint(_hash_lines(docs, id_column, text))
    num_lines = hashed_df.agg(F.sum(size("lines"))).first()[0] or 0
    num_buckets = min(
        max(get_parallelism(spark), num_lines // LINES_PER_BUCKET), MAX_BUCKETS
    )
    index = LineIndex(
        spark, new_scratch_path(spark, "lines"), num_buckets, min_documents
    )
    for batch in range(batches):
        index = index._add(hashed_df.filter(pmod(xxhash64("row"), batches) == batch))
    return index._strip(docs, hashed_df, id_column, text)


@dataclass(frozen=True)
class LineIndex:
    """An incremental index of document counts per line. Choose ``buckets`` for its final size.

    Adding a batch returns a new index without modifying existing files, and :meth:`open` only sees
    it after :meth:`commit`. A batch that fails partway can therefore be retried safely.
    """

    spark: SparkSession
    folder: str
    buckets: int
    min_documents: int = 10
    fan_in: int = 3
    runs: tuple[SortedRun, ...] = ()
    batches: int = 0

    def __post_init__(self) -> None:
        if self.fan_in < 2:
            raise ValueError("fan_in must be at least 2")

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> LineIndex:
        """Load the committed index with the most batches from ``folder``."""
        manifest = (
            spark.read.parquet(f"{folder}/manifest").orderBy(desc("batches")).first()
        )
        return cls(
            spark,
            folder,
            **{**manifest.asDict(), "runs": tuple(map(SortedRun._make, manifest.runs))},
        )

    def commit(self) -> None:
        """Append the current runs and settings to the manifest."""
        state = (
            self.buckets,
            self.min_documents,
            self.fan_in,
            list(self.runs),
            self.batches,
        )
        manifest_df = small_frame(self.spark, [state], MANIFEST_SCHEMA)
        manifest_df.write.mode("append").parquet(f"{self.folder}/manifest")

    def add(
        self, docs: DataFrame, id_column: str = "doc_id", text: str = "text"
    ) -> LineIndex:
        """Return a new index with this batch added. Each row is a document, even if duplicated."""
        return self._add(_hash_lines(docs, id_column, text))

    def frequent(self) -> DataFrame:
        """Return the hashed ``key`` of every line seen in at least ``min_documents`` documents."""
        return (
            self._merged(self.runs)
            .filter(F.col("documents") >= self.min_documents)
            .select("key")
        )

    def strip(
        self, docs: DataFrame, id_column: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Remove frequent lines from every row of ``docs`` and add ``n_lines`` and ``n_dropped``.

        Texts of any length are split on line feeds. Null or empty text counts as one blank line and
        is returned as an empty string. Ids may be null or duplicated, and empty input returns no
        rows. Other columns pass through, but existing ``n_lines`` and ``n_dropped`` columns are
        overwritten.
        """
        return self._strip(docs, _hash_lines(docs, id_column, text), id_column, text)

    def _add(self, hashed_df: DataFrame) -> LineIndex:
        lines_df = hashed_df.select(inline_outer("lines")).filter("first")
        counts_df = lines_df.groupBy("key").agg(count("*").alias("documents"))
        candidates_df = counts_df.join(
            self.frequent().hint("merge"), "key", "left_anti"
        )
        runs = [
            *self.runs,
            self._write(candidates_df.repartition(self.buckets, "key"), level=0),
        ]
        while len(runs) >= self.fan_in and runs[-self.fan_in].level == runs[-1].level:
            runs_to_compact = runs[-self.fan_in :]
            runs[-self.fan_in :] = [
                self._write(self._merged(runs_to_compact), runs[-1].level + 1)
            ]
        return replace(self, runs=tuple(runs), batches=self.batches + 1)

    def _strip(
        self, docs: DataFrame, hashed_df: DataFrame, id_column: str, text: str
    ) -> DataFrame:
        # Join against checkpoints so that adaptive query execution can split skewed partitions.
        frequent_df = checkpoint(self.frequent()).hint("merge")
        matched_df = hashed_df.select("row", inline_outer("lines")).join(
            frequent_df, "key", "left_semi"
        )
        row_col, dropped_col, lines_col = (
            unique_column_name(docs, name) for name in ("row", "dropped", "lines")
        )
        dropped_df = checkpoint(
            matched_df.groupBy("row")
            .agg(collect_set("number"))
            .toDF(row_col, dropped_col)
        )
        join_condition = _row_key(id_column, text) == F.col(row_col)
        retained_indices = array_except(
            sequence(lit(0), size(lines_col) - 1), dropped_col
        )
        cleaned_text = array_join(
            transform(retained_indices, lambda i: F.col(lines_col)[i]), "\n"
        )
        output_columns = {
            text: coalesce(cleaned_text, text_or_empty(text)),
            "n_lines": size(lines_col).cast("bigint"),
            "n_dropped": coalesce(array_size(dropped_col), lit(0)).cast("bigint"),
        }
        return (
            docs.join(dropped_df.hint("shuffle_hash"), join_condition, "left")
            .withColumn(lines_col, split(text_or_empty(text), "\n"))
            .withColumns(output_columns)
            .drop(row_col, dropped_col, lines_col)
        )

    def _merged(self, runs: Sequence[SortedRun]) -> DataFrame:
        if not runs:
            return small_frame(self.spark, [], RUN_SCHEMA)
        # Spark 4.1 treats a union of bucketed tables as bucketed, but only aligns the buckets in
        # a row-based union. The filter prevents a columnar union of the scans.
        union_df = reduce(
            DataFrame.union, (self._read(run).filter("documents > 0") for run in runs)
        )
        return union_df.groupBy("key").agg(F.sum("documents").alias("documents"))

    def _write(self, counts_df: DataFrame, level: int) -> SortedRun:
        run = SortedRun(level, f"level-{level}-{uuid.uuid4().hex}")
        with _temporary_catalog_table(self.spark) as table:
            writer = counts_df.write.bucketBy(self.buckets, "key").sortBy("key")
            writer.saveAsTable(table, "parquet", path=f"{self.folder}/{run.name}")
        return run

    def _read(self, run: SortedRun) -> DataFrame:
        with _temporary_catalog_table(self.spark) as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({RUN_SCHEMA}) USING parquet "
                f"CLUSTERED BY (key) SORTED BY (key) INTO {self.buckets} BUCKETS LOCATION {{path}}",
                path=f"{self.folder}/{run.name}",
            )
            return self.spark.table(table)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only tracks bucketing in its catalog. The table is external, so its files are preserved.
    """
    table = f"line_run_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def _row_key(id_column: str, text: str) -> Column:
    """Build a join key that distinguishes rows with null or duplicate ids if their texts differ."""
    return struct(
        col(id_column).alias("id"), xxhash64(text_or_empty(text)).alias("content")
    )


def _hash_lines(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    lines = map_slices(
        text_or_empty(text).cast("binary"), lambda: _line_keys, LINES_TYPE
    )
    return docs.select(_row_key(id_column, text).alias("row"), lines.alias("lines"))


def _line_keys(texts: pa.Array) -> pa.Array:
    """Return the hash, line number and first-occurrence flag of each non-blank line, per text."""
    keys = []
    line_numbers = []
    is_first = []
    offsets = [0]
    for text in texts.to_pylist():
        first_seen = {}
        for line_number, line in enumerate(text.lower().split(b"\n")):
            if stripped := line.strip():
                keys.append(xxh3_128_digest(stripped))
                line_numbers.append(line_number)
                is_first.append(
                    first_seen.setdefault(keys[-1], line_number) == line_number
                )
        offsets.append(len(keys))
    fields = map(
        pa.array, (keys, line_numbers, is_first), (pa.binary(), pa.int32(), pa.bool_())
    )
    lines = pa.StructArray.from_arrays(list(fields), ["key", "number", "first"])
    return pa.ListArray.from_arrays(offsets, lines)
