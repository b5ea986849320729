"""Jobs that maintain a persisted table must restart without losing or duplicating rows."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tabulyst.operators.mllib import score_binary
from tabulyst.plans import all_jobs, sql_statements
from tabulyst.plans.credit import accounts, scoring
from tabulyst.plans.demand import exports, segments
from tabulyst.plans.devices import monitoring
from tabulyst.sources.sinks import KeyedTable
from tabulyst.sources.tables import read_table
from tabulyst.streaming import append_stream, file_stream, replay
from tests.comparison import assert_same_table, rows, run_sql

STREAMING_JOBS = {
    "device_stream_country_counts": (
        "device_readings",
        monitoring.maintain_country_counts,
    ),
    "device_stream_hourly_alarms": (
        "device_readings",
        monitoring.maintain_hourly_alarms,
    ),
    "device_stream_latest_state": ("device_readings", monitoring.maintain_latest_state),
    "load_stream_profiles": ("load_readings", segments.maintain_yearly_profiles),
}


@pytest.fixture
def deliver(spark, odd_dir, tmp_path):
    """``deliver(name, *shards)`` writes table shards (0-2) to a directory and streams from it."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def add_shards(name, *shards):
        table = pq.read_table(f"{odd_dir}/{name}.parquet")
        for shard in shards:
            pq.write_table(
                table.take(np.arange(shard, len(table), 3)),
                input_dir / f"{shard}.parquet",
            )
        return file_stream(
            spark, str(input_dir), read_table(spark, odd_dir, name).schema, 1
        )

    return add_shards


@pytest.fixture
def crash_after_writing(monkeypatch):
    """Return a function that makes upserts fail after writing, the worst-case failure point.

    The patch stays active until ``monkeypatch.undo()``.
    """
    original_upsert = KeyedTable.upsert

    def upsert_and_crash(table, batch_df):
        original_upsert(table, batch_df)
        raise OSError("power cut")

    return lambda: monkeypatch.setattr(KeyedTable, "upsert", upsert_and_crash)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_resumes_after_crash(
    name, deliver, crash_after_writing, monkeypatch, odd_dir, output_dir
):
    table_name, run_stream = STREAMING_JOBS[name]
    run_stream(deliver(table_name, 2), output_dir)
    crash_after_writing()
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_stream(deliver(table_name, 0), output_dir)
    monkeypatch.undo()
    result = run_stream(deliver(table_name, 1), output_dir)
    assert_same_table(result.toArrow(), run_sql(sql_statements()[name], odd_dir))


def test_each_account_is_scored_once_across_restarts(
    spark, deliver, odd_dir, output_dir
):
    accounts_df = accounts.read_accounts(spark, odd_dir)
    model_path = f"{output_dir}/model"
    model = scoring.save_default_model(accounts_df, model_path)
    scoring.score_account_stream(deliver("credit_accounts", 1), model_path, output_dir)
    result = scoring.score_account_stream(
        deliver("credit_accounts", 0, 2), model_path, output_dir
    )
    assert rows(result) == rows(score_binary(accounts_df, model, keep=["account_id"]))
    num_incomplete = (
        accounts_df.count() - accounts_df.dropna(subset=list(accounts.FEATURES)).count()
    )
    assert result.filter("NOT scored AND score IS NULL").count() == num_incomplete > 0


@pytest.mark.parametrize(
    ("name", "first_files"),
    [
        ("device_stream_country_counts", 2),
        ("device_stream_latest_state", 1),
        ("load_stream_profiles", 5),
    ],
)
def test_backfill_picks_up_new_source_files(
    spark, tiny_dir, tmp_path, output_dir, name, first_files
):
    table_path = f"{STREAMING_JOBS[name][0]}.parquet"
    source_table = pq.read_table(f"{tiny_dir}/{table_path}")
    (tmp_path / table_path).mkdir()
    for file_indices in (range(first_files), range(first_files, 6)):
        for index in file_indices:
            shard = source_table.take(np.arange(index, len(source_table), 6))
            pq.write_table(shard, tmp_path / table_path / f"{index}.parquet")
        result = all_jobs()[name](spark, str(tmp_path), output_dir)
    assert_same_table(result.toArrow(), run_sql(sql_statements()[name], tiny_dir))
    assert spark.read.parquet(*result.inputFiles()).count() <= 1.25 * result.count()
    assert (
        "RocksDBStateStoreProvider"
        in Path(output_dir, "progress/offsets/0").read_text()
    )


def test_replay_rejects_modified_source_file(spark, tmp_path):
    path = str(tmp_path / "ids.parquet")
    sink_dir = str(tmp_path / "copy")
    pq.write_table(pa.table({"id": [1]}), path)
    for _ in range(2):
        assert rows(
            append_stream(replay(spark, path, "id bigint", sink_dir), sink_dir)
        ) == [(1,)]
    pq.write_table(pa.table({"id": [1, 2]}), path)
    with pytest.raises(ValueError, match="has changed"):
        replay(spark, path, "id bigint", sink_dir)


def test_export_file_with_appended_lines_is_upserted(spark, frame, output_dir):
    lines = [
        '"";"A"',
        "2013-01-01 00:15:00;1",
        "2013-01-01 00:15:00;2",
        "2013-01-01 00:30:00;3",
    ]
    store = exports.DemandStore(output_dir)
    schema = "line_id bigint, line string, file_name string"
    for num_lines in (2, 4):
        store.load(
            frame([(*line, "export") for line in enumerate(lines[:num_lines])], schema),
            batches=1,
        )
    assert rows(store.readings.read(spark).select("kw")) == [(2,), (3,)]


def test_no_account_is_scored_without_labels(spark, tiny_dir, tmp_path):
    unlabeled_df = accounts.read_accounts(spark, tiny_dir).replace(
        [0, 1], None, accounts.TARGET_COLUMN
    )
    unlabeled_df.write.parquet(str(tmp_path / "credit_accounts.parquet"))
    result = scoring.credit_stream_scoring(spark, str(tmp_path))
    assert (
        rows(result.drop("account_id")) == [(False, None, None)] * unlabeled_df.count()
    )


def test_multi_file_table_is_replayed_in_place(spark, tmp_path):
    spark.range(0, 60, 1, 6).write.parquet(str(tmp_path / "ids"))
    sink_dir = tmp_path / "copy"
    stream = replay(spark, str(tmp_path / "ids"), "id bigint", str(sink_dir))
    assert rows(append_stream(stream, str(sink_dir))) == rows(spark.range(60))
    assert len(list(sink_dir.glob("progress/commits/[0-9]"))) == 3
