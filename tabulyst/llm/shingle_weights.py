"""Compute TF-IDF weights for word shingles and banded MinHash signatures for each text.

A corpus has about as many distinct shingles as words, so their document frequencies are too
expensive to broadcast or join row by row. Instead, the compressed texts are hash-partitioned into
blocks of bounded size, and the shingle hashes into the same number of shards. Each block sends one
request per shard with pre-aggregated shingle counts. The shard sums the counts across blocks and
returns them in request order. This shuffles about six bytes per shingle and limits skew, since even
a very common shingle reaches its shard only once per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabulyst.llm.texts import (
    from_buffer,
    shingle_hashes,
    slices,
    split_words,
    to_buffer,
)
from tabulyst.llm.weighted_minhash import WeightedMinHash
from tabulyst.support.parallel import (
    cogroup_round_robin,
    get_parallelism,
    group_round_robin,
)

BLOCK_BYTES = 4 << 20
MAX_CACHED_TEXTS = 200_000

# A shard holds about a million shingles at any corpus size, so a five-byte key is sufficient. About
# one in a million collides, which slightly inflates its document frequency equally for all texts.
SHARD_KEY_BYTES = 5

FREQUENCY_REQUEST_SCHEMA = "shard int, block int, keys binary, counts binary"
FREQUENCY_RESPONSE_SCHEMA = "block int, shard int, counts binary"
PROFILE_SCHEMA = (
    "node binary, buckets array<bigint>, rarity double, "
    "profile struct<shingles: binary, weights: binary, total: double>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` is a candidate with probability ``1 - (1 - s ** rows) ** bands``:
    by default 99.96% at the threshold, and 5% at a similarity of 0.3.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 20
    rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows) < 1
        ):
            raise ValueError("expected a threshold in (0, 1] and positive counts")


class _ShingleBlock(NamedTuple):
    """Sorted unique shingle hashes and their term frequencies for each distinct text in a block."""

    nodes: list[bytes]
    offsets: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray


def inverse_document_frequency(doc_freqs: np.ndarray, num_texts: int) -> np.ndarray:
    """Compute the smoothed IDF ``1 + log((1 + N) / df)`` using log base ``1 + N``.

    Values range from 2 for a unique shingle down to 1, regardless of corpus size. With natural
    logarithms, the shingles shared by a large near-duplicate cluster would be down-weighted until
    the few edits outweighed them, and the cluster would go undetected.
    """
    return 2 - np.log(doc_freqs) / np.log(1 + num_texts)


def build_weighted_profiles(
    texts: DataFrame, count: int, total_bytes: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row, keyed by ``node``, for each distinct ``text`` that may have a near duplicate.

    ``count`` and ``total_bytes`` describe the distinct texts, over which document frequencies are
    computed. A text's similarity to any other is bounded by the fraction of its weight in shared
    shingles, so texts where that fraction is below the threshold are pruned with no loss of recall.
    Each remaining row has its LSH band keys in ``buckets``, its mean IDF in ``rarity``, and a
    ``profile`` with the shared ``shingles``, their ``weights`` and the ``total`` weight of all its
    shingles.
    """
    num_blocks = max(get_parallelism(texts.sparkSession), total_bytes // BLOCK_BYTES)
    with_block_id = texts.select(
        pmod(xxhash64("node"), num_blocks).cast("int"), "node", "text"
    )
    compressed = with_block_id.toDF("block", "node", "text").mapInArrow(
        _compress_new_texts, "block int, node binary, text binary"
    )
    requests = group_round_robin(compressed, "block", num_blocks).applyInArrow(
        lambda block: _build_frequency_requests(
            block, num_blocks, similarity.shingle_words
        ),
        FREQUENCY_REQUEST_SCHEMA,
    )
    responses = group_round_robin(requests, "shard", num_blocks).applyInArrow(
        _build_frequency_responses, FREQUENCY_RESPONSE_SCHEMA
    )
    schema = to_arrow_schema(StructType.fromDDL(PROFILE_SCHEMA))
    build_profiles = partial(_build_block_profiles, count, similarity)
    return cogroup_round_robin(compressed, responses, "block", num_blocks).applyInArrow(
        lambda block, counts: pa.Table.from_pylist(
            list(build_profiles(block, counts)), schema
        ),
        PROFILE_SCHEMA,
    )


def unpack_profile(profile: dict) -> tuple[np.ndarray, np.ndarray, float]:
    """Return a profile's sorted shared shingles, their weights, and the text's total weight."""
    shingles = np.frombuffer(profile["shingles"], np.uint32)
    return shingles, np.frombuffer(profile["weights"], np.float32), profile["total"]


def _compress_new_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lowercase and compress texts, skipping duplicates that this task has recently emitted."""
    compress = zstandard.ZstdCompressor(level=1).compress
    seen = set()
    for batch in batches:
        if len(seen) > MAX_CACHED_TEXTS:
            seen.clear()
        nodes = batch["node"].to_pylist()
        unseen = {node: index for index, node in enumerate(nodes) if node not in seen}
        seen.update(unseen)
        lowercased = (
            text for chunk in slices(batch["text"]) for text in pc.utf8_lower(chunk)
        )
        mask = [unseen.get(node) == index for index, node in enumerate(nodes)]
        compressed = [
            compress(text.as_buffer()) for text, keep in zip(lowercased, mask) if keep
        ]
        keys = batch.select(["block", "node"]).filter(pa.array(mask, pa.bool_()))
        yield keys.append_column("text", pa.array(compressed, pa.binary()))


def _read_block(rows: pa.Table, shingle_words: int) -> _ShingleBlock:
    text_by_node = dict(
        zip(rows["node"].to_pylist(), rows["text"].to_pylist(), strict=True)
    )
    texts = pa.array(
        map(zstandard.ZstdDecompressor().decompress, text_by_node.values()), pa.binary()
    )
    hashes, counts, sizes = [], [], [[0]]
    for chunk in slices(texts):
        shingles, offsets = shingle_hashes(split_words(chunk), shingle_words)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_run_start = np.ones(len(shingles) + 1, bool)
        is_run_start[1:-1] = shingles[1:] != shingles[:-1]
        is_run_start[offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        hashes.append(shingles[run_starts[:-1]])
        counts.append(np.diff(run_starts))
        sizes.append(np.diff(np.searchsorted(run_starts, offsets)))
    offsets = np.concatenate(sizes).cumsum()
    return _ShingleBlock(
        list(text_by_node), offsets, np.concatenate(hashes), np.concatenate(counts)
    )


def _build_frequency_requests(
    rows: pa.Table, num_shards: int, shingle_words: int
) -> pa.Table:
    """Build one request per shard. A hash's high bits select the shard and its low bits the key."""
    hashes, doc_freqs = np.unique(
        _read_block(rows, shingle_words).hashes, return_counts=True
    )
    shard_ids = (hashes >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)
    offsets = np.flatnonzero(
        np.diff(shard_ids.view(np.int64), prepend=-1, append=num_shards)
    )
    keys = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :SHARD_KEY_BYTES]
    return pa.table(
        {
            "shard": shard_ids[offsets[:-1]].astype(np.int32),
            "block": pa.repeat(rows["block"][0], len(offsets) - 1),
            "keys": from_buffer(keys.ravel(), offsets * SHARD_KEY_BYTES),
            "counts": _pack_counts(doc_freqs, offsets),
        }
    )


def _build_frequency_responses(questions: pa.Table) -> pa.Table:
    """Return the global document frequencies of the shingles in each request to a shard."""
    buffer, offsets = to_buffer(questions["keys"].combine_chunks())
    keys = np.pad(
        buffer.reshape(-1, SHARD_KEY_BYTES), ((0, 0), (0, 8 - SHARD_KEY_BYTES))
    )
    _, shingle_ids = np.unique(keys.view("<u8").ravel(), return_inverse=True)
    doc_freqs = np.bincount(shingle_ids, _unpack_counts(questions["counts"]))[
        shingle_ids
    ]
    packed_counts = _pack_counts(doc_freqs, offsets // SHARD_KEY_BYTES)
    return questions.select(["block", "shard"]).append_column("counts", packed_counts)


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compress each segment of counts. Nearly all are 1, so they take only a few bits each."""
    compress = zstandard.ZstdCompressor(level=1).compress
    values = counts.astype(np.float32)
    return pa.array(
        [compress(values[a:b]) for a, b in pairwise(offsets.tolist())], pa.binary()
    )


def _unpack_counts(packed_counts: pa.ChunkedArray) -> np.ndarray:
    buffers = map(zstandard.ZstdDecompressor().decompress, packed_counts.to_pylist())
    return np.frombuffer(b"".join(buffers), np.float32).astype(np.float64)


def _build_block_profiles(
    count: int, similarity: SimilarityConfig, rows: pa.Table, answers: pa.Table
) -> Iterator[dict]:
    block = _read_block(rows, similarity.shingle_words)
    _, shingle_ids = np.unique(block.hashes, return_inverse=True)
    doc_freqs = _unpack_counts(answers.sort_by("shard")["counts"])[shingle_ids]
    weights = (block.counts * inverse_document_frequency(doc_freqs, count)).astype(
        np.float32
    )
    text_indices = np.flatnonzero(np.diff(block.offsets))
    total_weights, shared_weights, shingle_counts = (
        np.add.reduceat(values, block.offsets[text_indices], dtype=np.float64)
        for values in (weights, weights * (doc_freqs > 1), block.counts)
    )
    minhash = WeightedMinHash(similarity.bands, similarity.rows, similarity.seed)
    for index in np.flatnonzero(
        shared_weights >= (similarity.threshold - 1e-9) * total_weights
    ):
        text_slice = slice(
            *block.offsets[text_indices[index] : text_indices[index] + 2]
        )
        is_shared = doc_freqs[text_slice] > 1
        # 32-bit hashes are enough to distinguish the shingles within a pair of texts.
        short_hashes = (block.hashes[text_slice][is_shared] >> np.uint64(32)).astype(
            np.uint32
        )
        shingles, run_starts = np.unique(short_hashes, return_index=True)
        yield {
            "node": block.nodes[text_indices[index]],
            "buckets": minhash.band_keys(block.hashes[text_slice], weights[text_slice]),
            "rarity": total_weights[index] / shingle_counts[index],
            "profile": {
                "shingles": shingles.tobytes(),
                "weights": np.add.reduceat(
                    weights[text_slice][is_shared], run_starts
                ).tobytes(),
                "total": total_weights[index],
            },
        }
