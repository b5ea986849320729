"""Score document quality with boosted trees trained on full-text statistics."""

from __future__ import annotations

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tabulyst.functions.columns import ColumnOrName, col
from tabulyst.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from tabulyst.llm.frames import bounded_sample
from tabulyst.llm.texts import (
    map_slices,
    text_or_empty,
    offsets_to_segment_ids,
    shingle_hashes,
    split_words,
    to_buffer,
)
from tabulyst.support.batches import from_matrix, to_matrix, to_numpy

# Byte classes whose relative frequencies in a text are used as features.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "bracket": b"()[]{}<>",
    "symbol": b"#$%&*+/=@\\^_`|~",
    "non_ascii": bytes(range(128, 256)),
}
SENTENCE_ENDS = (b".", b"!", b"?", b'"')
BULLETS = (b"-", b"*", "•".encode())
ELLIPSES = (b"...", "…".encode())
SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 15
SHORT_LINE_BYTES = 30


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier that uses only text features."""

    trees: BoostedTrees

    def score(self, text: ColumnOrName) -> Column:
        """Return a column with the probability, from 0 to 1, that each text is high quality.

        Texts are not truncated. Nulls are treated as empty strings, which are scored normally.
        Identical texts get identical scores, regardless of any other column.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(self.trees.probability(_feature_matrix(texts)))

        return map_slices(text_or_empty(text), lambda: score_batch, "double")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_examples: int = 50_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 0,
) -> QualityModel:
    """Fit a model on a random sample of up to ``max_examples`` ids labelled 1 (good) or 0 (bad).

    Features are computed on the executors, so no text is collected to the driver. Null ids and
    other label values are ignored. Labels are deduplicated by id, with conflicts resolved to 0.
    With no training examples, every text scores 0.5.
    """
    id_labels = labels.select(
        col(id_column).alias("id"), col(label_column).cast("int").alias("label")
    )
    valid_labels = id_labels.filter(F.col("id").isNotNull() & F.col("label").isin(0, 1))
    deduped_labels = valid_labels.groupBy("id").agg(F.min("label").alias("label"))
    sampled_labels = broadcast(bounded_sample(deduped_labels, "id", max_examples, seed))
    texts = docs.select(
        col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    features = map_slices(F.col("text"), lambda: _feature_arrays, "array<float>")
    examples = (
        texts.join(sampled_labels, "id")
        .select("id", "label", features.alias("features"))
        .groupBy("id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("id")
    )
    matrix = to_matrix(examples["features"])
    return QualityModel(
        fit_boosted_trees(matrix, to_numpy(examples["label"]), seed=seed)
    )


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute byte, word and line features for each text, keyed by feature name."""
    return {
        **_byte_statistics(texts),
        **_word_statistics(texts),
        **_line_statistics(texts),
    }


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_statistics(texts).values())).astype(np.float32)


def _feature_arrays(texts: pa.Array) -> pa.Array:
    return from_matrix(_feature_matrix(texts))


def _byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    buffer, offsets = to_buffer(texts)
    counts = [
        np.bincount(buffer[start:end], minlength=256)
        for start, end in pairwise(offsets)
    ]
    freqs = np.array(counts) / np.maximum(np.diff(offsets), 1)[:, None]
    return {
        "log_bytes": np.log1p(np.diff(offsets)),
        "byte_entropy": -(freqs * np.log2(np.maximum(freqs, 1e-12))).sum(axis=1),
        **{
            f"{name}_share": freqs[:, list(byte_values)].sum(axis=1)
            for name, byte_values in BYTE_CLASSES.items()
        },
    }


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    word_counts = np.diff(words.offsets)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, values.cumsum())[words.offsets]) / np.maximum(
            word_counts, 1
        )

    repeated_word_ratio, top_word_ratio = _repetition_ratios(
        words.hashes, words.offsets
    )
    repeated_trigram_ratio, top_trigram_ratio = _repetition_ratios(
        *shingle_hashes(words, 3)
    )
    return {
        "log_words": np.log1p(word_counts),
        "mean_word_length": mean_per_text(words.lengths),
        "short_word_share": mean_per_text(words.lengths <= SHORT_WORD_BYTES),
        "long_word_share": mean_per_text(words.lengths >= LONG_WORD_BYTES),
        "repeated_word_share": repeated_word_ratio,
        "top_word_share": top_word_ratio,
        "repeated_phrase_share": repeated_trigram_ratio,
        "top_phrase_share": top_trigram_ratio,
    }


def _repetition_ratios(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's duplicate ratio and the relative frequency of its most common item."""
    totals = np.diff(offsets)
    keys = offsets_to_segment_ids(offsets) << 40 | (hashes >> np.uint64(24)).view(
        np.int64
    )
    unique_keys, counts = np.unique(keys, return_counts=True)
    max_counts = np.zeros(len(totals), counts.dtype)
    np.maximum.at(max_counts, unique_keys >> 40, counts)
    duplicate_counts = totals - np.bincount(unique_keys >> 40, minlength=len(totals))
    return duplicate_counts / np.maximum(totals, 1), max_counts / np.maximum(totals, 1)


def _line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    rows = []
    for text in texts.cast(pa.large_binary()).to_pylist():
        lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
        totals = {
            "mean_line_length": sum(map(len, lines)),
            "repeated_line_share": len(lines) - len(set(lines)),
            "short_line_share": sum(len(line) < SHORT_LINE_BYTES for line in lines),
            "sentence_line_share": sum(line.endswith(SENTENCE_ENDS) for line in lines),
            "bullet_line_share": sum(line.startswith(BULLETS) for line in lines),
            "ellipsis_line_share": sum(line.endswith(ELLIPSES) for line in lines),
        }
        rows.append(
            {name: total / max(len(lines), 1) for name, total in totals.items()}
        )
    return {name: np.array([row[name] for row in rows]) for name in rows[0]}
