"""Checkpoints and scratch directories on shared storage that survives executor loss."""

from __future__ import annotations

import atexit
import posixpath
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tabulyst.support.settings import session_setting

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_setup_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A cluster must name that setting. Only a local session falls back to a temporary folder, from
    which the intermediate results, but not the outputs, are removed when the process ends.
    """
    sc = spark.sparkContext
    with _setup_lock:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        current_dir = sc.getCheckpointDir()
        if configured_dir and not _is_subdirectory(current_dir, configured_dir):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            _set_temp_checkpoint_dir(sc)
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique job output path next to the scratch directory, so it survives cleanup."""
    return f"{posixpath.dirname(get_shared_dir(spark))}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so the planner has accurate size statistics."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared directory and truncate its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Run :func:`checkpoint` on ``df`` and have Spark delete the shuffle files used to compute it.

    Otherwise the files stay on executor disks until garbage collection triggers their cleanup.
    """
    # A query captures this setting when it is created.
    with session_setting(df.sparkSession, SHUFFLE_CLEANUP_SETTING, "true"):
        cleanup_enabled_df = df.select("*")
    return checkpoint(cleanup_enabled_df)


@contextmanager
def resident(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``df`` within the context for iterative use. Lost partitions are recomputed.

    Unlike a checkpoint, the cache preserves partitioning and sort order, so joins and aggregations
    on its partition key do not shuffle ``df`` again.
    """
    df.persist()
    try:
        # The planner only knows a cache's partitioning once it has been materialised.
        df.count()
        yield df
    finally:
        df.unpersist()


def _is_subdirectory(path: str | None, parent: str) -> bool:
    parent_path = parent.split(":", 1)[-1].strip("./")
    return path is not None and f"/{parent_path}/" in path


def _set_temp_checkpoint_dir(sc: SparkContext) -> None:
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tabulyst-")
    sc.setCheckpointDir(temp_dir)
    scratch_dir = f"{temp_dir}/{posixpath.basename(sc.getCheckpointDir())}"
    atexit.register(shutil.rmtree, scratch_dir, ignore_errors=True)
