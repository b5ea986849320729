import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np

from tabulyst.llm import near_dedup
from tabulyst.llm.components import connected_components
from tabulyst.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tabulyst.llm.weighted_minhash import WeightedMinHash
from tests.comparison import rows

SCHEMA = "doc_id bigint, text string"


def brute_force_duplicate_groups(texts):
    distinct = sorted(set(texts), key=texts.index)
    words = [re.findall(r"\w+", text.lower()) for text in distinct]
    counts = [
        Counter(tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))) for w in words
    ]
    doc_freq = Counter(shingle for tf in counts for shingle in tf)
    idf = {
        shingle: 2 - math.log(n, 1 + len(distinct)) for shingle, n in doc_freq.items()
    }
    weights = [
        Counter({shingle: n * idf[shingle] for shingle, n in tf.items()})
        for tf in counts
    ]
    group_ids = [texts.index(text) for text in distinct]
    for a, b in combinations(range(len(distinct)), 2):
        if (weights[a] & weights[b]).total() >= 0.8 * (weights[a] | weights[b]).total():
            low, high = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                low if group_id == high else group_id for group_id in group_ids
            ]
    return [group_ids[distinct.index(text)] for text in texts]


def test_minhash_collision_rate_approximates_weighted_jaccard(rng):
    hashes = rng.integers(1 << 64, size=1500, dtype=np.uint64)
    weights_a, weights_b = rng.uniform(1, 6, (2, 1500))
    weights_a[:200] = weights_b[-100:] = 0
    sampler = WeightedMinHash(bands=400, rows=5, seed=1)
    signatures = [
        sampler.samples(hashes[w > 0], w[w > 0]) for w in (weights_a, weights_b)
    ]
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert abs((signatures[0] == signatures[1]).mean() - similarity) < 0.04


def test_duplicate_groups_match_brute_force(frame, prose, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE_SIDE_BYTES", 4000)
    rng, shared_prefix, texts = random.Random(3), prose(60), []
    for _ in range(3):
        variants = [prose(150)]
        for _ in range(30):
            words = rng.choice(variants).split()
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(150)] = prose(1)
            variants.append(" ".join(words))
        texts += variants
    texts += [f"{shared_prefix} {prose(size)}" for size in range(1, 40, 2)]
    rng.shuffle(texts)
    expected = [
        (i, root, i == root)
        for i, root in enumerate(brute_force_duplicate_groups(texts))
    ]
    assert 10 < sum(is_canonical for *_, is_canonical in expected) < 60
    assert rows(find_near_duplicates(frame(enumerate(texts), SCHEMA))) == expected


def test_keeps_one_row_per_group_with_edge_cases(frame, prose):
    long_text = prose(60_000)
    unique = [
        (1, None),
        (3, "Two words"),
        (5, "?!"),
        (6, "..."),
        (7, long_text),
        (None, "no id"),
    ]
    duplicates = [
        (2, ""),
        (4, "two, WORDS!"),
        (8, f"{long_text} end"),
        (None, long_text),
        *[(3, "Two words")] * 50,
    ]
    docs = frame(
        [(*row, "a", "b") for row in unique + duplicates],
        f"{SCHEMA}, key string, node string",
    )
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert Counter(rows(result)) == Counter((*row, "a", "b") for row in unique)


def test_handles_empty_input(frame):
    assert rows(find_near_duplicates(frame([], SCHEMA))) == []


def test_connected_components_of_path_and_star_graphs(frame, rng, many_partitions):
    path = [bytes([node]) for node in rng.permutation(30)]
    star_edges = [(bytes([255]), bytes([node])) for node in range(100, 200)]
    edges = frame(
        [*zip(path, path[1:]), *star_edges], "a binary, b binary"
    ).repartition(4)
    expected = [(node, 0) for node in range(30)] + [
        (node, 100) for node in [*range(100, 200), 255]
    ]
    assert [
        (node[0], root[0]) for node, root in rows(connected_components(edges))
    ] == expected
