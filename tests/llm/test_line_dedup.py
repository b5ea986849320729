from tabulyst.llm import queries
from tabulyst.llm.line_dedup import LineIndex, drop_frequent_lines
from tests.comparison import assert_same_table, get_physical_plan, rows, run_sql

SCHEMA = "doc_id bigint, text string"


def test_frequent_line_report_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries.FREQUENT_LINE_REPORT_SQL, sample_dir)
    assert max(expected["n_dropped"].to_pylist()) > 0
    assert_same_table(
        queries.frequent_line_report(spark, sample_dir).toArrow(), expected
    )


def test_drop_frequent_lines_handles_edge_cases(frame):
    cases = [
        (1, "Menu\none\n\n \t", "one\n\n \t", 4, 1),
        (2, " MENU\r\ntwo\n\nmenu", "two\n", 4, 2),
        (2, "same id\nmenu", "same id", 2, 1),
        (None, "menu", "", 1, 1),
        (3, None, "", 1, 0),
        (4, "", "", 1, 0),
        (5, "\xa0menu\nÉ\né", "\xa0menu\nÉ\né", 3, 0),
        (6, "own\nmenu\n" * 50_000, "own\n" * 50_000, 100_001, 50_000),
        *[(7, "thrice", "", 1, 1)] * 3,
    ]
    records = [(*case[:2], 8, 9, -1) for case in cases]
    docs = frame(records, f"{SCHEMA}, row int, Lines int, n_lines int")
    result = drop_frequent_lines(docs, min_documents=3, batches=2)
    assert result.columns == ["doc_id", "text", "row", "Lines", "n_lines", "n_dropped"]
    expected = [
        (doc_id, cleaned, 8, 9, *counts) for doc_id, _, cleaned, *counts in cases
    ]
    assert sorted(rows(result), key=repr) == sorted(expected, key=repr)


def test_drop_frequent_lines_handles_empty_input(frame):
    assert rows(drop_frequent_lines(frame([], SCHEMA), batches=1)) == []


def test_index_compacts_runs_and_reopens_at_last_commit(spark, frame, tmp_path):
    index = LineIndex(spark, str(tmp_path), buckets=2, min_documents=2, fan_in=2)
    for batch in range(3):
        index = index.add(frame([(batch, f"footer\nline {batch}")], SCHEMA))
    assert [run.level for run in index.runs] == [1, 0]
    assert spark.read.parquet(f"{tmp_path}/{index.runs[-1].name}").count() == 1
    assert "Exchange" not in get_physical_plan(index.frequent())

    index.commit()
    index.add(frame([(3, "line 0")], SCHEMA))
    reopened = LineIndex.open(spark, str(tmp_path))
    assert reopened == index
    assert rows(reopened.strip(frame([(9, "line 0\nFooter")], SCHEMA))) == [
        (9, "line 0", 2, 1)
    ]


def test_index_aggregates_counts_across_runs(spark, frame, tmp_path):
    batch = frame([(1, "a\nb\nc")], SCHEMA)
    index = (
        LineIndex(spark, str(tmp_path), buckets=2, min_documents=2)
        .add(batch)
        .add(batch)
    )
    assert len(index.runs) == 2 and len(index.frequent().collect()) == 3
