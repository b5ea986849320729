import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tabulyst.llm import queries
from tabulyst.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tabulyst.llm.packing_plan import best_fit_decreasing, plan_patterns
from tabulyst.llm.tokens import tokenize, unpack_ids, vocabulary_path
from tests.comparison import to_sorted_pandas, rows


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(str(vocabulary_path(queries.TOKENIZER_FILE)))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def count_sequences(plan):
    return sum(pattern.repeats for pattern in plan)


@given(st.lists(st.integers(0, 30), min_size=1, max_size=14))
@settings(deadline=None, max_examples=40)
def test_plan_assigns_each_piece_exactly_once(counts):
    plan = plan_patterns(np.array([0, *counts]))
    assigned = Counter(
        length for lengths, repeats in plan for length in lengths * repeats
    )
    assert [assigned[length + 1] for length in range(len(counts))] == counts
    assert all(sum(lengths) <= len(counts) and repeats > 0 for lengths, repeats in plan)


def test_pattern_packing_beats_best_fit_on_exact_fit_triples(rng):
    first, second = rng.integers(27, 38, (2, 3000))
    histogram = np.bincount([*first, *second, *(100 - first - second)], minlength=101)
    assert (
        count_sequences(plan_patterns(histogram))
        <= 3015
        < 3200
        < count_sequences(best_fit_decreasing(histogram.tolist()))
    )


def test_tokenize_matches_reference_tokenizer_on_edge_cases(frame, encode, prose):
    texts = [
        None,
        "",
        "  a  b\n\n c\xa0 d　\ne ",
        "it's <|endoftext|> 😀",
        prose(20_000),
    ]
    texts.append("\n" * 1_100_000 + "end")
    ids = tokenize("text", vocabulary_path(queries.TOKENIZER_FILE))
    result = frame(enumerate(texts), "n int, text string").select("n", unpack_ids(ids))
    assert rows(result) == [(n, encode(text)) for n, text in enumerate(texts)]


def test_documents_are_split_and_packed_efficiently(spark, tiny_dir, encode):
    expected = []
    for doc in (
        pq.read_table(f"{tiny_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array([*encode(doc["text"]), 2], "<u4")
        for piece, stop in enumerate(range(len(ids), 0, -1024)[::-1]):
            start = max(stop - 1024, 0)
            expected.append(
                [doc["doc_id"], piece, start, stop - start, zlib.crc32(ids[start:stop])]
            )
    layout = to_sorted_pandas(
        queries.packed_documents(spark, tiny_dir), "sequence_id", "offset"
    )
    assert sorted(layout.iloc[:, :5].to_numpy().tolist()) == expected
    end_offsets = layout.groupby("sequence_id").length.cumsum()
    assert (
        layout.offset == end_offsets - layout.length
    ).all() and end_offsets.max() == 1024
    best_fit_count = count_sequences(
        best_fit_decreasing(np.bincount(layout.length).tolist())
    )
    assert (
        layout.sequence_id.nunique() == layout.sequence_id.max() + 1 <= best_fit_count
    )


def test_assembled_sequences_include_edge_case_rows(frame):
    docs = [(1, None), (None, []), (3, [5, 6]), (3, [5, 6]), (4, [10, 11, 12, 13, 14])]
    records = [
        (n, ids and np.array(ids, "<u4").tobytes() or None, 0) for n, ids in docs
    ]
    pieces = split_into_pieces(
        frame(records, "doc_id int, ids binary, length int"), "ids", 4, end_id=2
    )
    packed = pack_pieces(
        pieces.withColumns({"size": lit("mine"), "offset": lit(-1)}), 4
    )
    assert packed.columns[-3:] == ["size", "sequence_id", "offset"]
    assert rows(assemble_sequences(packed).select(unpack_ids("ids"), "offsets")) == [
        *[([5, 6, 2, 2], [0, 3])] * 2,
        ([10, 11], [0]),
        ([12, 13, 14, 2], [0]),
    ]


def test_accepts_empty_input_and_rejects_oversized_pieces(frame):
    schema = "doc_id int, piece int, length bigint"
    assert rows(pack_pieces(frame([], schema), 4096)) == []
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(frame([(1, 0, 9)], schema), 8)
