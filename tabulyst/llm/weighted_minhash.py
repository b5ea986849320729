"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010), with LSH banding.

The probability that two weighted sets yield the same sample is their weighted Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from tabulyst.llm.texts import splitmix64_finalize

TABLE_BITS = 11
SHINGLES_PER_BATCH = 512


class WeightedMinHash:
    """Draws ``bands * rows`` samples from a weighted set of 64-bit hashes.

    The algorithm needs four random variables per element and sample. Generating them would dominate
    the runtime, so each comes from its own seeded lookup table, indexed by different hash bits.
    """

    def __init__(self, bands: int, rows: int, seed: int):
        rng = np.random.default_rng(seed)
        shape = (1 << TABLE_BITS, bands * rows)
        self.bands = bands
        self.tables = np.array(
            [
                rng.gamma(2, size=shape),
                rng.random(shape),
                *rng.exponential(size=(2, *shape)),
            ],
            np.float32,
        )
        self.salts = rng.integers(1 << 64, size=bands * rows, dtype=np.uint64)

    def samples(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the signature: a hash of each sample's selected element and weight level."""
        columns = np.arange(len(self.salts))
        min_scores = np.full(len(columns), np.inf)
        signature = np.zeros(len(columns), np.uint64)
        log_weights = np.log(weights, dtype=np.float32)[:, None]
        for start in range(0, len(hashes), SHINGLES_PER_BATCH):
            batch = hashes[start : start + SHINGLES_PER_BATCH]
            step, offset, exponential_a, exponential_b = (
                table.take(
                    batch.view(np.int64) >> n * TABLE_BITS & len(table) - 1, axis=0
                )
                for n, table in enumerate(self.tables)
            )
            level = np.floor(log_weights[start : start + len(batch)] / step + offset)
            scores = np.log(exponential_a + exponential_b) - step * (level - offset + 1)
            min_idx = scores.argmin(axis=0)
            batch_min = scores[min_idx, columns]
            level = level[min_idx, columns].astype(np.int64)
            signature = np.where(
                batch_min < min_scores,
                batch[min_idx] + level.view(np.uint64),
                signature,
            )
            min_scores = np.minimum(batch_min, min_scores)
        return signature

    def band_keys(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one LSH key per band. Two sets share a key if all samples in that band match."""
        salted = splitmix64_finalize(self.samples(hashes, weights) ^ self.salts)
        return salted.reshape(self.bands, -1).sum(axis=1).view(np.int64)
