"""Word-level tokenization cache for vocabularies whose tokens never span two words.

Words repeat often in a corpus, so each task encodes a distinct word once and builds the token ids
of its texts from cache lookups.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabulyst.llm.texts import concatenate, from_buffer, to_buffer
from tabulyst.support.batches import to_numpy

MAX_CACHED_WORDS = 1 << 18
MAX_CACHED_WORD_BYTES = 64

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


class WordCache:
    """Caches the packed token ids returned by ``encode_words`` for the most frequent words."""

    def __init__(self, encode_words: Callable[[pa.Array], pa.Array]):
        self.encode_words = encode_words
        self.words = self.ids = pa.array([], pa.binary())
        self.uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text and update the cache."""
        content, offsets = to_buffer(texts)
        boundaries = _find_word_boundaries(content, offsets)
        num_cached = len(self.words)
        # Dictionary encoding preserves first-seen order, so cached words keep their indices.
        words = pa.concat_arrays(
            [self.words, from_buffer(content, boundaries)]
        ).dictionary_encode()
        ids = pa.concat_arrays(
            [self.ids, self.encode_words(words.dictionary[num_cached:])]
        )
        word_indices = words.indices[num_cached:]

        counts = np.bincount(to_numpy(word_indices), minlength=len(ids))
        counts[:num_cached] += self.uses
        cacheable = np.flatnonzero(
            to_numpy(pc.binary_length(words.dictionary)) <= MAX_CACHED_WORD_BYTES
        )
        top_idx = cacheable[
            np.argsort(-counts[cacheable], kind="stable")[:MAX_CACHED_WORDS]
        ]
        self.words, self.ids, self.uses = (
            words.dictionary.take(top_idx),
            ids.take(top_idx),
            counts[top_idx],
        )
        return concatenate(ids.take(word_indices), np.searchsorted(boundaries, offsets))


def _find_word_boundaries(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus the positions where a space or newline follows non-whitespace.

    No pre-token crosses these boundaries. Positions that might follow multi-byte whitespace are
    skipped, which is safe because it only produces a longer word.
    """
    is_separator = (content[2:] == ord(" ")) | (content[2:] == ord("\n"))
    positions = np.flatnonzero(is_separator & (content[1:-1] > ord(" "))) + 2
    ambiguous = (content[positions - 1] > 127) & np.isin(
        content[positions - 2], WIDE_SPACE_BYTES
    )
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[positions[~ambiguous]] = is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
