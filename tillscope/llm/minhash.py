"""Shingling, MinHash signatures and a sequential Bayesian test for pruning candidate pairs.

The test is BayesLSH-Lite (Satuluri and Parthasarathy, 2012), applied to signatures that store one byte per MinHash.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillscope.llm.hashing import mix64, rolling_hashes
from tillscope.llm.ragged import (
    offsets_from_lengths,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from tillscope.llm.words import Words

# Probability that two different MinHash values collide when reduced to one byte.
COLLISION_PROBABILITY = 1 / 256


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH with a configurable similarity threshold and recall.

    Texts are similar if the Jaccard similarity of their shingle sets (``shingle_words`` consecutive ASCII-lowercased
    words) is at least ``percent / 100``. A pair with similarity s shares no band with probability
    ``(1 - s ** band_hashes) ** n_bands``: by default 3e-7 at the threshold, and lower above it. Signatures are compared
    in rounds of ``batch_hashes`` hashes, with ``miss_probability`` split evenly across the rounds.
    """

    shingle_words: int = 5
    percent: int = 80
    n_hashes: int = 192
    band_hashes: int = 5
    batch_hashes: int = 32
    miss_probability: float = 1e-6
    seed: int = 0

    @property
    def n_bands(self) -> int:
        return self.n_hashes // self.band_hashes

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes and their offsets. A short text forms a single shingle."""
        words = Words(texts, lower=True)
        width = self.shingle_words
        # Zero-pad between texts so that a short text's only shingle does not extend into the next text.
        starts = offsets_from_lengths(words.counts + width)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        shingles = rolling_hashes(padded, width)[
            concat_ranges(starts[:-1], counts)
        ].view(np.int64)
        offsets = offsets_from_lengths(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct_offsets = run_offsets(shingles, parent_indices(offsets))
        return shingles[distinct_offsets[:-1]], np.searchsorted(
            distinct_offsets, offsets
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one signature row of ``n_hashes`` bytes per shingle set."""
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.n_hashes, dtype=np.uint32
            )
            | 1
        )
        values = shingles.astype(np.uint32) | 1
        non_empty = np.flatnonzero(np.diff(offsets))
        min_hashes = np.zeros((len(offsets) - 1, self.n_hashes), np.uint64)
        permuted = np.empty_like(values)
        starts = offsets[non_empty]
        for column, multiplier in enumerate(multipliers):
            min_hashes[non_empty, column] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return mix64(min_hashes).astype(np.uint8)

    def least_matches(self) -> list[int]:
        """Return each round's minimum match count for a non-negligible posterior probability of being similar.

        Assumes a uniform prior on similarity.
        """
        similarity = (np.arange(2000) + 0.5) / 2000
        match_prob = similarity + (1 - similarity) * COLLISION_PROBABILITY
        rounds = range(self.batch_hashes, self.n_hashes + 1, self.batch_hashes)
        thresholds = []
        for n_compared in rounds:
            matches = np.arange(n_compared + 1)[:, None]
            log_density = matches * np.log(match_prob) + (
                n_compared - matches
            ) * np.log1p(-match_prob)
            density = np.exp(log_density - log_density.max(axis=1, keepdims=True))
            posterior = density[:, similarity >= self.percent / 100].sum(
                axis=1
            ) / density.sum(axis=1)
            thresholds.append(
                int(np.argmax(posterior >= self.miss_probability / len(rounds)))
            )
        return thresholds

    def survivors(
        self, signatures: np.ndarray, pairs: np.ndarray, thresholds: list[int]
    ) -> np.ndarray:
        """Return the ``pairs`` of signature rows that pass every round. Pruned pairs skip the remaining comparisons."""
        matches = np.zeros(len(pairs), np.int64)
        for round_idx, threshold in enumerate(thresholds):
            batch = signatures[
                :, round_idx * self.batch_hashes : (round_idx + 1) * self.batch_hashes
            ]
            matches += np.count_nonzero(
                batch[pairs[:, 0]] == batch[pairs[:, 1]], axis=1
            )
            pairs = pairs[matches >= threshold]
            matches = matches[matches >= threshold]
        return pairs

    def first_shared_band(
        self, signatures: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        bands = signatures[:, : self.n_bands * self.band_hashes].reshape(
            -1, self.n_bands, self.band_hashes
        )
        return (bands[pairs[:, 0]] == bands[pairs[:, 1]]).all(axis=2).argmax(axis=1)

    def similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two complete, sorted shingle sets meets the threshold."""
        intersection_size = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )
