"""Shared fixtures: a local SparkSession, DataFrame factories, and test data directories."""

import os
from contextlib import suppress
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tabulyst import build_session
from tabulyst.support.batches import from_matrix
from tabulyst.support.small import small_frame
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "6g",
        "spark.local.dir": str(tmp_path_factory.mktemp("shuffles")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with DST to expose unintended dependence on the session time zone.
        "spark.sql.session.timeZone": "Europe/Lisbon",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def frame(spark):
    """``frame(rows, ddl)`` builds a small DataFrame."""
    return partial(small_frame, spark)


@pytest.fixture(scope="session")
def vectors(spark):
    """``vectors(matrix, **columns)`` builds a DataFrame of ``id``, ``features`` and ``columns``."""

    def build_df(matrix, **columns):
        features = from_matrix(np.ascontiguousarray(matrix, float))
        table = pa.table(
            {"id": np.arange(len(matrix)), "features": features, **columns}
        )
        return spark.createDataFrame(table)

    return build_df


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles stay partitioned like large ones."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.fixture
def shuffle_bytes(spark):
    """``shuffle_bytes()`` returns the total size of this test's shuffle files still on disk."""
    local_dir = Path(spark.sparkContext.getConf().get("spark.local.dir"))
    existing = set(local_dir.rglob("shuffle_*.data"))

    def get_size(path):
        with suppress(FileNotFoundError):
            return path.stat().st_size

    return lambda: sum(
        get_size(p) or 0 for p in set(local_dir.rglob("shuffle_*.data")) - existing
    )


@pytest.fixture
def rng():
    return np.random.default_rng(7)


@pytest.fixture(scope="session")
def tiny_dir():
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory):
    return write_edge_case_tables(tiny_dir, tmp_path_factory.mktemp("odd"))


def _data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
