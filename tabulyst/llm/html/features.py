"""Content model features derived from a node's subtree, attributes, ancestors and siblings."""

from __future__ import annotations

import numpy as np

from tabulyst.llm.html import dom
from tabulyst.llm.html.dom import Nodes

MIN_STORY_CHARS = 40
# Boilerplate tags such as <form> may just wrap the article, so they also count as containers.
CONTAINER_TRAITS = dom.CONTAINER | dom.FURNITURE

OWN_TRAITS = {
    "paragraph": dom.PARAGRAPH,
    "headline": dom.HEADLINE,
    "heading": dom.HEADING,
    "list": dom.LIST,
    "table": dom.TABLE,
    "container": CONTAINER_TRAITS,
}
INHERITED_TRAITS = {
    "article": dom.ARTICLE,
    "main": dom.MAIN,
    "content_name": dom.CONTENT_NAME,
    "header": dom.HEADER | dom.HEADER_NAME,
}


def own_text_lengths(nodes: Nodes) -> np.ndarray:
    """Return the length of each text node, or 0 for element nodes."""
    return np.fromiter(map(len, nodes.texts), np.int64, len(nodes.texts))


def in_furniture(nodes: Nodes) -> np.ndarray:
    """Return a mask of the nodes within boilerplate elements such as menus, adverts and comments.

    Boilerplate is identified by tag or attributes. Wrappers around the article, such as a
    page-wide form or a "with-sidebar" container, are not treated as boilerplate.
    """
    root = np.flatnonzero(nodes.is_root)[_page_indices(nodes)]
    mains, articles, headlines, headings, paragraphs = (
        nodes.below(nodes.has(trait))
        for trait in (dom.MAIN, dom.ARTICLE, dom.HEADLINE, dom.HEADING, dom.PARAGRAPH)
    )
    non_link_chars = nodes.below(own_text_lengths(nodes) - nodes.link_chars)
    share = _share(non_link_chars, non_link_chars[root])
    titles = articles + headlines + headings
    has_main_headline = (headlines > 0) & (
        (headlines == headlines[root]) | (share > 0.5)
    )
    spans_page = (titles > 0) & (titles == titles[root]) & (share > 0.9)
    is_wrapper = (mains > 0) | (paragraphs > 0) & (has_main_headline | spans_page)
    return nodes.above(nodes.has(dom.FURNITURE | dom.FURNITURE_NAME) & ~is_wrapper) > 0


def node_features(nodes: Nodes) -> dict[str, np.ndarray]:
    """Compute per-node features, keyed by name. No feature depends on the words in the text."""
    parent = nodes.parent
    is_text = nodes.has(dom.TEXT)
    own_chars = own_text_lengths(nodes)
    index = np.arange(len(own_chars))
    roots = np.flatnonzero(nodes.is_root)
    page_ids = _page_indices(nodes)
    # A text node that is its element's only child uses that element's parent and siblings.
    element = np.where(is_text, parent, index)
    block = np.where(is_text & (nodes.end[parent] - parent == 2), parent, index)
    block_parent = parent[block]

    is_boilerplate = in_furniture(nodes)
    depth = nodes.above(~is_text)
    own_prose = (own_chars - nodes.link_chars) * ~is_boilerplate
    chars = nodes.below(own_chars)
    prose = nodes.below(own_prose)
    text_counts = nodes.below(is_text)
    link_density = _share(nodes.below(nodes.link_chars), chars)
    prose_share = _share(prose, prose[roots][page_ids])
    child_counts = np.bincount(parent, (chars > 0) & ~nodes.is_root, len(own_chars))
    is_headline = nodes.has(dom.HEADLINE) & (chars > 0) & ~is_boilerplate
    headlines = nodes.below(is_headline)

    # Landmarks: "core" directly contains the most prose, and "frame" the most one level down.
    # "story" is the deepest subtree with a headline and at least MIN_STORY_CHARS of other prose.
    direct_prose = np.bincount(block_parent, own_prose, len(own_chars))
    non_headline_prose = prose - nodes.below(prose * is_headline)
    is_story = (headlines > 0) & (non_headline_prose >= MIN_STORY_CHARS)
    landmark_scores = {
        "core": direct_prose,
        "frame": np.bincount(parent, direct_prose, len(own_chars)),
        "story": depth * is_story,
        "headline": depth * is_headline,
    }
    features = {
        "is_text": is_text,
        "is_loose_text": is_text & (block == index),
        "in_furniture": is_boilerplate,
        "depth": depth,
        "log_chars": np.log1p(chars),
        "log_runs": np.log1p(text_counts),
        "log_chars_per_node": np.log1p(chars / (nodes.end - index)),
        "link_density": link_density,
        "prose_share": prose_share,
        "holds_headline": headlines > 0,
        "siblings": np.log1p(child_counts[block_parent]),
        "share_among_siblings": _share(chars, chars[block_parent]),
        "log_chars_per_sibling": np.log1p(_share(chars, child_counts))[block_parent],
        "parent_link_density": link_density[block_parent],
        "parent_prose_share": prose_share[block_parent],
        "parent_is_container": nodes.has(CONTAINER_TRAITS)[block_parent],
        "parent_siblings": np.log1p(child_counts[parent[block_parent]]),
        "grandparent_link_density": link_density[parent[block_parent]],
    }
    features |= {
        f"is_{name}": nodes.has(trait)[element] for name, trait in OWN_TRAITS.items()
    }
    for name, trait in INHERITED_TRAITS.items():
        inherits_trait = nodes.above(nodes.has(trait)) > 0
        trait_share = _share(nodes.below(own_prose * inherits_trait), prose)
        features[f"in_{name}"], features[f"{name}_share"] = inherits_trait, trait_share
        features[f"page_{name}_share"] = trait_share[roots][page_ids]
    container_depth = nodes.above(nodes.has(CONTAINER_TRAITS))
    for name, scores in landmark_scores.items():
        landmark = _argmax_per_page(scores, roots, page_ids)
        before = nodes.end <= landmark
        after = index >= nodes.end[landmark]
        features[f"page_has_{name}"] = scores[landmark] > 0
        features[f"side_of_{name}"] = after.astype(int) - before
        features[f"on_path_of_{name}"] = ~before & ~after & (scores[landmark] > 0)
        features[f"containers_beyond_{name}"] = (
            container_depth - container_depth[landmark]
        )
    return features


def feature_matrix(nodes: Nodes) -> np.ndarray:
    """Return :func:`node_features` as a matrix with one row per node."""
    return np.array(list(node_features(nodes).values()), np.float32).T


def _page_indices(nodes: Nodes) -> np.ndarray:
    return nodes.is_root.cumsum() - 1


def _share(part: np.ndarray, total: np.ndarray) -> np.ndarray:
    return part / np.maximum(total, 1)


def _argmax_per_page(
    scores: np.ndarray, roots: np.ndarray, page_ids: np.ndarray
) -> np.ndarray:
    """For each node, return the index of the highest-scoring node in its page (first on ties)."""
    max_indices = np.flatnonzero(scores == np.maximum.reduceat(scores, roots)[page_ids])
    return max_indices[np.searchsorted(max_indices, roots)][page_ids]
