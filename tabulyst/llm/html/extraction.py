"""Train a main text classifier on DOM nodes and select a consistent set of nodes per page."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import posexplode, struct, xxhash64

from tabulyst.functions.columns import ColumnOrName
from tabulyst.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from tabulyst.llm.frames import bounded_sample
from tabulyst.llm.html.dom import LABELLED, TEXT, Nodes
from tabulyst.llm.html.features import feature_matrix, in_furniture
from tabulyst.llm.texts import from_buffer, map_slices, text_or_empty, to_buffer
from tabulyst.support.storage import checkpoint


@dataclass(frozen=True)
class ContentModel:
    """Boosted trees that predict the log-odds that a node's subtree contains main text."""

    trees: BoostedTrees

    def main_text(self, html: ColumnOrName) -> Column:
        """Extract a page's main text: the selected blocks in document order, joined by spaces.

        Character references are decoded, and whitespace within a block is collapsed to one space.
        This column function parses pages in full, regardless of length, nesting depth or malformed
        markup. Null pages and pages without an article return an empty string. The result is
        deterministic and depends only on ``html``.
        """
        return map_slices(
            text_or_empty(html).cast("binary"), lambda: self._extract, "string"
        )

    def _extract(self, pages: pa.Array) -> pa.Array:
        nodes = _parse_pages(pages)
        scorable = _select_scorable_nodes(nodes)
        log_odds = np.zeros(len(nodes.texts))
        log_odds[scorable] = self.trees.log_odds(feature_matrix(nodes)[scorable])
        selected = (decode_hierarchy(nodes, log_odds) & nodes.has(TEXT)).tolist()
        page_ranges = pairwise([*np.flatnonzero(nodes.is_root).tolist(), len(selected)])
        texts = [
            " ".join(compress(nodes.texts[lo:hi], selected[lo:hi]))
            for lo, hi in page_ranges
        ]
        return pa.array(texts, pa.string())


def decode_hierarchy(nodes: Nodes, log_odds: np.ndarray) -> np.ndarray:
    """Return the most likely selection mask in which every selected node has a selected parent.

    Scores are computed bottom-up as a node's own log-odds plus its children's positive scores.
    High-scoring paragraphs can therefore outweigh a low-scoring container, while rejecting a
    container also rejects its weakly positive descendants.
    """
    scores = log_odds.tolist()
    parents = nodes.parent.tolist()
    for node in reversed(range(len(scores))):
        if scores[node] > 0 and parents[node] != node:
            scores[parents[node]] += scores[node]
    return nodes.above(np.array(scores) <= 0) == 0


def fit_content_model(
    labelled_df: DataFrame, html: str = "html", max_nodes: int = 60_000, seed: int = 0
) -> ContentModel:
    """Fit a content model on a random sample of up to ``max_nodes`` nodes from labelled pages.

    Main text is labelled with the ``data-main-text`` attribute; boilerplate such as menus and
    adverts inside a labelled element does not count as main text. Null pages are treated as
    empty. A model trained on no examples selects nothing.
    """
    examples = map_slices(
        text_or_empty(html).cast("binary"),
        lambda: _build_training_examples,
        "array<binary>",
    )
    pages = checkpoint(
        labelled_df.select(
            xxhash64(text_or_empty(html)).alias("page"), examples.alias("rows")
        )
    )
    nodes = pages.select("page", posexplode("rows").alias("node", "example"))
    sample = bounded_sample(nodes, struct("page", "node"), max_nodes, seed).toArrow()
    buffer, _ = to_buffer(sample["example"].combine_chunks())
    matrix = (
        buffer.view(np.float32).reshape(len(sample), -1) if sample else np.zeros((0, 2))
    )
    trees = fit_boosted_trees(matrix[:, 1:], matrix[:, 0], trees=80, depth=6, seed=seed)
    return ContentModel(trees)


def _parse_pages(pages: pa.Array) -> Nodes:
    return Nodes.parse(page.decode(errors="replace") for page in pages.to_pylist())


def _select_scorable_nodes(nodes: Nodes) -> np.ndarray:
    """Return the indices of nodes that contain text.

    Nodes that only wrap another element are skipped to avoid double-counting its evidence.
    """
    text_counts = nodes.below(nodes.has(TEXT))
    is_wrapped = (
        (text_counts == text_counts[nodes.parent]) & ~nodes.has(TEXT) & ~nodes.is_root
    )
    text_counts[nodes.parent[is_wrapped]] = 0
    return np.flatnonzero(text_counts)


def _build_training_examples(pages: pa.Array) -> pa.Array:
    """Return the label and features of each scorable node as packed floats, grouped by page."""
    nodes = _parse_pages(pages)
    is_main = (
        nodes.has(TEXT) & (nodes.above(nodes.has(LABELLED)) > 0) & ~in_furniture(nodes)
    )
    scorable = _select_scorable_nodes(nodes)
    matrix = np.column_stack([nodes.below(is_main) > 0, feature_matrix(nodes)])[
        scorable
    ]
    buffer = np.ascontiguousarray(matrix, np.float32)
    examples = from_buffer(
        buffer.ravel(), np.arange(len(scorable) + 1) * 4 * matrix.shape[1]
    )
    page_offsets = np.searchsorted(scorable, np.flatnonzero(nodes.is_root))
    return pa.ListArray.from_arrays(
        pa.array([*page_offsets, len(scorable)], pa.int32()), examples
    )
