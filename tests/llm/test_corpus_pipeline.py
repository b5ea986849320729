import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline

DOCUMENTS = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "n_chars": "int64",
        "n_lines": "string",
        "key": "string",
    }
)
LABELS = pa.schema({"doc_id": "int64", "quality": "int32"})


def run(spark, data_dir, docs, labels):
    """Run the pipeline and return each stage's output table, in order."""
    for name, records, schema in (
        ("documents", docs, DOCUMENTS),
        ("labels", labels, LABELS),
    ):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in records], schema
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))
    return [
        pq.read_table(data_dir / "out" / name) for name, _ in corpus_pipeline.STAGES
    ]


def test_applies_all_stages_to_corpus_with_edge_cases(spark, tmp_path, prose):
    # The low-quality text and the credential are synthetic test data.
    good = {n: prose(200) for n in range(30)} | {None: prose(200), 30: None, 31: ""}
    good |= {
        32: prose(30_000),
        33: f"{good[0]} more",
        34: f"{prose(200)} token = 0123456789abcdef",
    }
    spam = {n: prose(200).replace(" ", "$$$ ") for n in range(100, 120)}
    with_footer = {n: f"{good[n]}\nAll rights kept" for n in range(10, 22)}
    docs = [
        (*row, None, "mine", "too")
        for row in [*(good | with_footer | spam).items(), (1, good[1])]
    ]
    labels = [(n, int(n in good)) for n in [*good, *spam] if n not in (5, 105)]
    *doc_tables, packed = run(spark, tmp_path, docs, labels)

    assert all(table.schema.names == DOCUMENTS.names for table in doc_tables)
    assert all(set(table["n_lines"].to_pylist()) == {"mine"} for table in doc_tables)
    filtered, stripped, deduplicated, masked = (
        {row["doc_id"]: row["text"] for row in table.to_pylist()}
        for table in doc_tables
    )
    assert filtered == good | with_footer
    assert stripped == good | {30: ""}
    assert deduplicated.keys() == good.keys() - {31, 33} and len(doc_tables[2]) == len(
        deduplicated
    )
    assert masked == deduplicated | {34: good[34][:-16] + "[SECRET]"}
    assert all(row["n_chars"] == len(row["text"]) for row in doc_tables[3].to_pylist())
    assert set(packed["doc_id"].to_pylist()) == masked.keys()


def test_handles_empty_corpus(spark, tmp_path):
    assert [len(table) for table in run(spark, tmp_path, [], [])] == [0] * 5
