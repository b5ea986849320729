import base64
import hashlib
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken

from tabulyst.llm import queries
from tabulyst.llm.bpe import BytePairCodec
from tabulyst.llm.pre_tokens import SPLIT_PATTERN, all_characters
from tabulyst.llm.tokens import unpack_ids, vocabulary_path
from tests.comparison import rows

BYTES = [bytes([byte]) for byte in range(256)]
EDGE_CASE_FRAGMENTS = [
    *"ab1.'st \n\t\r\x00\x1c\x85\xa0  　éß中😀▁",
    "  ",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library():
    lines = vocabulary_path(queries.RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_edge_case_texts_match_tiktoken_and_round_trip(frame, library, prose):
    rng = random.Random(1)
    texts = [None, "", " ", "same", "same", "<unk>", "a" * 5000, prose(40_000)]
    texts += ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=40)) for _ in range(400)]
    codec = BytePairCodec.from_rank_file(vocabulary_path(queries.RANK_FILE))
    docs = frame([(text, "mine") for text in texts], "text string, ids string")
    encoded = docs.withColumn("packed", codec.encode("text"))
    result = encoded.select(
        "text", "ids", unpack_ids("packed"), codec.decode("packed")
    ).collect()
    assert len(result) == len(texts)
    for text, passthrough, ids, decoded in result:
        assert ids == library.encode_ordinary(text or "")
        assert (decoded, passthrough) == ((text or "").encode(), "mine")


def test_pre_tokenization_matches_tiktoken_across_unicode_planes(frame, library):
    # A contraction is a separate pre-token after a letter or number. After punctuation, its
    # apostrophe is grouped with the punctuation instead.
    words = [f"{character}'s" for character in all_characters()[::13]]
    texts = [(" ".join(words[start::20]),) for start in range(20)]
    codec = BytePairCodec.from_rank_file(vocabulary_path(queries.RANK_FILE))
    encoded = frame(texts, "text string").select(
        "text", unpack_ids(codec.encode("text"))
    )
    assert all(ids == library.encode_ordinary(text) for text, ids in encoded.collect())


def test_merges_by_rank_and_keeps_vocabulary_words_intact(frame):
    codec = BytePairCodec.from_tokens([*BYTES, b"bc", b"ab", b"aa", b"xyz"])
    docs = frame([("abc",), ("aaa",), ("xyz",), ("xyzz",)], "text string")
    assert rows(docs.select("text", unpack_ids(codec.encode("text")))) == [
        ("aaa", [258, 97]),
        ("abc", [97, 256]),
        ("xyz", [259]),
        ("xyzz", [120, 121, 122, 122]),
    ]
    ids = frame([(None,), (np.array([97, 999, 256], "<u4").tobytes(),)], "ids binary")
    assert rows(ids.select(codec.decode("ids"))) == [(b"",), (b"abc",)]
    assert rows(docs.limit(0).select(codec.encode("text"))) == []


def test_rejects_vocabulary_with_missing_byte():
    with pytest.raises(ValueError, match="every byte"):
        BytePairCodec.from_tokens(BYTES[1:])


def test_round_trip_report_matches_tiktoken(spark, tiny_dir, library):
    expected = []
    for doc in pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist():
        ids = np.array(library.encode_ordinary(doc["text"]), "<u4")
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (ids, doc["text"].encode())
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert rows(queries.byte_pair_round_trip(spark, tiny_dir)) == sorted(expected)
