"""Vectorized text processing on flat byte buffers, with bounded memory per task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

from tabulyst.functions.columns import ColumnOrName, col
from tabulyst.support.batches import to_numpy

SLICE_BYTES = 1 << 20
HASH_BASE = 0x9E3779B97F4A7C15

# Byte lookup table that lowercases ASCII. ASCII punctuation and whitespace map to 0, the delimiter.
WORD_CODES = np.array(
    [b if b > 127 else ord(chr(b).lower()) * chr(b).isalnum() for b in range(256)],
    np.uint8,
)

SliceFunction = Callable[[pa.Array], pa.Array]


class Words(NamedTuple):
    """Word hashes and lengths for a batch of texts. Text ``i`` spans ``offsets[i]:offsets[i+1]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def text_or_empty(text: ColumnOrName) -> Column:
    """Replace null text with an empty string."""
    return coalesce(col(text), lit(""))


def map_slices(
    values: Column,
    factory: Callable[[], SliceFunction],
    return_type: str,
    size: int = SLICE_BYTES,
) -> Column:
    """Apply a function to a string or binary column in slices of about ``size`` bytes.

    Each task calls ``factory`` once to create the function, so it can hold a model or a cache.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slice_fn = None
        for batch in batches:
            slice_fn = slice_fn or factory()
            yield from map(slice_fn, slices(batch, size))

    return arrow_udf(apply, return_type)(values)


def slices(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split an array into consecutive slices of about ``size`` bytes, keeping values whole."""
    ends = np.cumsum(to_numpy(pc.binary_length(values).fill_null(0)), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(ends // size, prepend=-1, append=-1))
    return (values[start:stop] for start, stop in pairwise(boundaries.tolist()))


def to_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values as a contiguous byte buffer and offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffer(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets, without copying the bytes."""
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concatenate(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary ``parts`` between each pair of consecutive offsets into one value."""
    content, part_offsets = to_buffer(parts)
    return from_buffer(content, part_offsets[offsets])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def split_words(texts: pa.Array) -> Words:
    """Hash every run of ASCII letters, digits and non-ASCII characters, ignoring ASCII case."""
    content, offsets = to_buffer(texts)
    codes = np.insert(WORD_CODES.take(content), offsets, 0)
    boundaries = np.flatnonzero(np.diff(codes != 0)) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    # Polynomial hash over the whole buffer. Dividing by the power at the start of each word makes
    # its hash independent of position.
    powers = np.full(len(codes), HASH_BASE, np.uint64).cumprod()
    inverse_powers = powers[-1 - starts] * np.uint64(
        pow(HASH_BASE, -len(codes), 1 << 64)
    )
    powers *= codes
    hashes = splitmix64_finalize(np.add.reduceat(powers, starts) * inverse_powers)
    return Words(
        hashes,
        ends - starts,
        np.searchsorted(starts, offsets + np.arange(len(offsets))),
    )


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each ``width``-word shingle, and the per-text offsets.

    A text with fewer words yields one shingle of all its words, or none if it has no words.
    """
    word_counts = np.diff(words.offsets)
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], width - 1), 0)
    hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for shift in range(width):
        hashes *= np.uint64(HASH_BASE)
        hashes += padded[shift : shift + len(hashes)]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    offsets = np.concatenate([[0], shingle_counts.cumsum()])
    gaps = words.offsets + (width - 1) * np.arange(len(offsets)) - offsets
    return (
        splitmix64_finalize(
            hashes[np.arange(offsets[-1]) + np.repeat(gaps[:-1], shingle_counts)]
        ),
        offsets,
    )
