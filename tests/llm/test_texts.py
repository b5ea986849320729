import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tabulyst.llm.texts import shingle_hashes, slices, split_words

TEXTS = st.lists(st.none() | st.text("abAB é,\n", max_size=30), min_size=1, max_size=6)


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_shingle_hashes_match_iff_words_match(texts, width):
    expected = []
    for text in texts:
        words = re.findall(r"\w+", (text or "").lower())
        count = max(len(words) - width + 1, bool(words))
        expected.append([tuple(words[start : start + width]) for start in range(count)])
    hashes, offsets = shingle_hashes(split_words(pa.array(texts, pa.string())), width)
    assert np.diff(offsets).tolist() == list(map(len, expected))
    shingles = sum(expected, [])
    assert len(set(zip(shingles, hashes))) == len(set(shingles)) == len(set(hashes))


@given(TEXTS, st.integers(1, 40))
@settings(deadline=None)
def test_slices_contain_each_value_exactly_once(texts, size):
    parts = [part.to_pylist() for part in slices(pa.array(texts, pa.string()), size)]
    assert sum(parts, []) == texts and all(parts)
