from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col, spark_partition_id

from tabulyst.support import batches, storage
from tabulyst.support.parallel import group_round_robin, ensure_min_partitions
from tabulyst.support.small import TooLargeError, collect_bounded
from tabulyst.support.vectors import pack_matrix, unpack_matrix

MATRIX_ENTRIES = st.integers(-300, 300).map(float) | st.floats(
    allow_nan=False, allow_infinity=False
)


def test_shared_dir_is_under_checkpoint_dir_and_scratch_paths_are_unique(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in storage.get_shared_dir(spark)
    assert storage.new_scratch_path(spark, "x") != storage.new_scratch_path(spark, "x")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage._set_temp_checkpoint_dir(SimpleNamespace(master=master))


def test_output_path_is_outside_shared_dir(spark):
    output_path = storage.new_output_path(spark, "report")
    assert spark.conf.get(storage.CHECKPOINT_SETTING) in output_path
    assert not output_path.startswith(storage.get_shared_dir(spark))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(TooLargeError, match="more than 3 things"):
        collect_bounded(spark.range(4), 3, "things")


def test_ensure_min_partitions_repartitions_only_when_below_minimum(spark):
    df = spark.range(0, 100, 1, 16)
    assert ensure_min_partitions(df) is df
    assert ensure_min_partitions(spark.range(0, 100, 1, 1)).rdd.getNumPartitions() > 1


def test_ensure_min_partitions_distributes_duplicate_rows_evenly(spark):
    df = spark.range(0, 1000, 1, 1).select((col("id") * 0).alias("value"))
    sizes = dict(
        ensure_min_partitions(df, 4).groupBy(spark_partition_id()).count().collect()
    )
    assert list(sizes.values()) == [250] * 4


def test_resident_dataframe_is_not_reshuffled(spark):
    def make_range_df(num_rows, column_name):
        return spark.range(num_rows).select(col("id").cast("int").alias(column_name))

    with storage.resident(
        make_range_df(4, "owner").repartitionById(4, "owner")
    ) as cached_df:
        cogrouped = group_round_robin(make_range_df(3, "part"), "part", 4).cogroup(
            cached_df.groupBy("owner")
        )
        result_df = cogrouped.applyInArrow(
            lambda left, right: right.slice(0, len(left)), "owner int"
        )
        assert sorted(row.owner for row in result_df.collect()) == [0, 1, 2]
        assert (
            "ENSURE_REQUIREMENTS"
            not in result_df._jdf.queryExecution().executedPlan().toString()
        )
    assert not cached_df.is_cached


def test_large_partial_aggregates_are_merged_on_executors_in_multiple_stages(
    spark, monkeypatch
):
    monkeypatch.setattr(batches, "MERGE_FAN_IN", 3)
    blocks = batches.BlockDataset.pack(
        spark.range(0, 1000, 1, 12), lambda table: table["id"].to_numpy()
    )
    assert blocks.aggregate(np.sum, summary_bytes=1 << 30) == 499_500


def test_block_size_is_bounded_for_large_partition_of_narrow_rows(spark):
    blocks = batches.BlockDataset.pack(
        spark.range(0, 200_000, 1, 1), lambda table: table.num_rows
    )
    sizes = blocks.aggregate(lambda num_rows: [num_rows], summary_bytes=64)
    assert sum(sizes) == 200_000 and max(sizes) <= 40_000


def test_aggregate_batches_returns_none_for_empty_input(spark):
    assert batches.aggregate_batches(spark.range(0), len, summary_bytes=8) is None


@pytest.mark.parametrize(
    "bad", [[[1.0], [1.0, 2.0]], [[1.0], None], [[None]], [[float("nan")]]]
)
def test_to_matrix_rejects_ragged_or_incomplete_vectors(bad):
    with pytest.raises(ValueError, match="feature vectors"):
        batches.to_matrix(pa.array(bad, pa.list_(pa.float64())))


@given(st.lists(arrays(float, (2, 3), elements=MATRIX_ENTRIES), min_size=1, max_size=4))
def test_pack_matrix_is_lossless_and_independent_of_batching(matrices):
    column = pa.chunked_array([pack_matrix(matrix) for matrix in matrices])
    assert np.array_equal(unpack_matrix(column, 3), np.vstack(matrices))
    assert column.to_pylist() == pack_matrix(np.vstack(matrices)).to_pylist()
