"""Ingestion of the meter operator's wide-format export files."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, bit_xor, col, lit, when, xxhash64

from tabulyst.operators.joins import semi_join
from tabulyst.operators.series import yearly_coverage
from tabulyst.operators.splits import random_split
from tabulyst.plans.demand.readings import CLIENT_SERIES
from tabulyst.plans.demand.segments import client_profiles
from tabulyst.sources.sinks import KeyedTable, publish_tables, read_parquet_or_empty
from tabulyst.sources.tables import read_table
from tabulyst.sources.wide_exports import (
    extract_series_names,
    parse_wide_exports,
    read_lines,
)
from tabulyst.support.parallel import run_concurrently
from tabulyst.support.storage import (
    new_output_path,
    new_scratch_path,
    checkpoint_to_parquet,
)

DEMAND_COLUMN_RENAMES = {"series": "client", "value": "kw"}
MANIFEST_SCHEMA = "file_name string, last_line_id bigint, checksum bigint"


@dataclass(frozen=True)
class DemandStore:
    """Directory-backed store that upserts overlapping exports, keeping the latest values."""

    folder: str

    @property
    def readings(self) -> KeyedTable:
        """Readings deduplicated by client and timestamp: latest line, then rightmost field."""
        schema = "client string, ts timestamp_ntz, kw double, line_id bigint, field int"
        return KeyedTable(
            f"{self.folder}/readings", schema, ["client", "ts"], ["line_id", "field"]
        )

    @property
    def quarantine(self) -> KeyedTable:
        """Lines that failed to parse."""
        schema = "file_name string, line_id bigint, line string, reason string"
        return KeyedTable(
            f"{self.folder}/quarantine", schema, ["file_name", "line_id"], ["reason"]
        )

    def load(self, lines: DataFrame, batches: int = 3) -> None:
        """Load new or changed files in batches; an interruption loses at most one batch of work."""
        spark = lines.sparkSession
        batch_names = [f"batch{index}" for index in range(batches)]
        manifest = read_parquet_or_empty(spark, self._ledger, MANIFEST_SCHEMA)
        pending_lines = semi_join(
            lines, _build_file_manifest(lines).subtract(manifest), "file_name"
        )
        # Partition the lines by batch up front so that each batch scans only its own partition.
        staging_path = new_scratch_path(spark, "batches")
        batched_lines = random_split(
            pending_lines, "file_name", dict.fromkeys(batch_names, 1), seed=0
        )
        batched_lines.write.partitionBy("split").parquet(staging_path)
        for batch_name in batch_names:
            batch = read_parquet_or_empty(
                spark, f"{staging_path}/split={batch_name}", lines.schema
            )
            if batch.inputFiles():
                self.load_batch(batch)
        run_concurrently(
            spark,
            [
                partial(table.compact, spark)
                for table in (self.readings, self.quarantine)
            ],
        )

    def load_batch(self, lines: DataFrame) -> None:
        """Idempotently upsert a batch of whole files, then record them in the manifest."""
        parsed, rejected = parse_wide_exports(lines)
        valid_readings = (
            parsed.withColumnsRenamed(DEMAND_COLUMN_RENAMES)
            .drop("file_name")
            .dropna(subset=["kw"])
        )
        run_concurrently(
            lines.sparkSession,
            [
                lambda: self.readings.upsert(valid_readings),
                lambda: self.quarantine.upsert(rejected),
            ],
        )
        _build_file_manifest(lines).write.parquet(self._ledger, mode="append")

    @property
    def _ledger(self) -> str:
        return f"{self.folder}/loaded-files"


def load_export_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpivot wide export files (one column per client) into a long-format readings table.

    Publishes and returns ``readings``. Also publishes the rejected lines as ``quarantine``.
    """
    parsed, rejected = parse_wide_exports(
        read_table(spark, data_dir, "load_export_lines")
    )
    readings = parsed.withColumnsRenamed(DEMAND_COLUMN_RENAMES).select(
        "file_name", "client", "ts", "kw"
    )
    return publish_tables({"readings": readings, "quarantine": rejected}, output_dir)[
        "readings"
    ]


def load_export_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert overlapping exports into one table, so that revised values replace earlier ones.

    Rerunning with the same ``output_dir`` resumes an interrupted load or adds new files and lines.
    """
    store = DemandStore(output_dir or new_output_path(spark, "demand"))
    store.load(read_table(spark, data_dir, "load_export_lines"))
    return store.readings.read(spark).drop("field")


def report_export_profiles(
    spark: SparkSession, path: str, output_dir: str | None = None
) -> DataFrame:
    """Build each client's normalised average daily profile for 2013-2014 from an export directory.

    Returns one row per client in the file headers; ``profile`` is null for idle clients. Publishes
    ``profiles``, ``readings`` for all years, yearly ``coverage``, and ``quarantine``.
    """
    lines = read_lines(spark, path)
    parsed, rejected = parse_wide_exports(lines)
    readings = checkpoint_to_parquet(
        parsed.withColumnsRenamed(DEMAND_COLUMN_RENAMES).drop("line_id", "field")
    )
    clients = extract_series_names(lines).toDF("client")
    total_readings = aggregate(
        "readings", lit(0).cast("bigint"), lambda acc, count: acc + count
    )
    profiles = clients.join(client_profiles(readings), "client", "left").select(
        "client",
        total_readings.alias("readings"),
        "idle",
        col("level").alias("mean_kw"),
        when(~col("idle") & (col("level") != 0), col("profile")).alias("profile"),
    )
    tables = {
        "profiles": profiles.fillna({"readings": 0, "idle": False}),
        "readings": readings,
        "coverage": yearly_coverage(readings, CLIENT_SERIES).toDF(
            "year", "days", "clients", "idle_clients"
        ),
        "quarantine": rejected,
    }
    return publish_tables(tables, output_dir)["profiles"]


def _build_file_manifest(lines: DataFrame) -> DataFrame:
    """Return each file's last line ID and checksum, matching ``MANIFEST_SCHEMA``."""
    checksum = bit_xor(xxhash64("line_id", "line")).alias("checksum")
    return lines.groupBy("file_name").agg(
        F.max("line_id").alias("last_line_id"), checksum
    )
