import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tabulyst.sources.sinks import KeyedTable, publish_tables, read_published_table
from tests.comparison import rows


def test_read_published_table_returns_latest_successful_run(spark, tmp_path):
    output_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_published_table(spark, output_dir, "ids")
    for count in (1, 2, 2):
        assert (
            publish_tables({"ids": spark.range(count)}, output_dir)["ids"].count()
            == count
        )

    failing_df = spark.range(1).select(raise_error("disk full").cast("int").alias("x"))
    with pytest.raises(PySparkException, match="disk full"):
        publish_tables({"ids": spark.range(9), "report": failing_df}, output_dir)
    assert rows(read_published_table(spark, output_dir, "ids")) == [(0,), (1,)]


def test_upserts_are_order_independent_idempotent_and_survive_compaction(
    spark, frame, tmp_path
):
    schema = "key string, version int, value string"
    table = KeyedTable(str(tmp_path / "log"), schema, ["key"], ["version"])
    assert table.read(spark).count() == 0
    newer_df = frame([("a", 2, "new"), (None, 1, "unnamed")], schema)
    for batch_df in (
        newer_df,
        frame([("a", 1, "old"), ("a", None, "oldest")], schema),
        newer_df,
    ):
        table.upsert(batch_df)

    expected = [(None, 1, "unnamed"), ("a", 2, "new")]
    assert rows(table.read(spark)) == expected
    table.compact(spark)
    assert rows(spark.read.parquet(*table.read(spark).inputFiles())) == expected
    table.upsert(frame([("a", 3, "newest"), (None, 0, "stale")], schema))
    assert rows(table.read(spark)) == [(None, 1, "unnamed"), ("a", 3, "newest")]
