"""Shingling, MinHash signatures, LSH band keys and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit per MinHash value. Values shared by
two sets cancel when their sketches are XORed, so every bit encodes the few that differ. At high
similarity, a 64-byte sketch is therefore nearly as accurate as the full signature.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from raceform.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_run_starts,
)
from raceform.llm.words import NON_WHITESPACE, Words, ngram_hashes

NUM_PERMUTATIONS = 256
SKETCH_BITS = 512
SKETCH_WORDS = SKETCH_BITS // 64

_SALTS = mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
_HASH_MULTIPLIERS = _SALTS.astype(np.uint32) | np.uint32(1)
_HASH_INCREMENTS = (_SALTS >> np.uint64(32)).astype(np.uint32)
_MARGIN_DEVIATIONS = 6


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and the sorted 64-bit hashes of each text's distinct shingles.

    A text with fewer than ``shingle_size`` words yields a single shingle of all its words.
    """
    words = Words.of(texts, NON_WHITESPACE)
    word_hashes = words.hashes()
    offsets, window_starts = words.window_starts(shingle_size)
    shingles = ngram_hashes(word_hashes, shingle_size)[window_starts]
    is_short = (words.counts > 0) & (words.counts < shingle_size)
    short_bounds = zip(words.offsets[:-1][is_short], words.offsets[1:][is_short])
    short_shingles = [
        ngram_hashes(word_hashes[start:end], end - start)[0]
        for start, end in short_bounds
    ]
    shingles = np.insert(
        shingles, offsets[:-1][is_short], np.array(short_shingles, np.uint64)
    )
    offsets += lengths_to_offsets(is_short)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    distinct_indices = find_run_starts(shingles, offsets_to_parent_indices(offsets))
    return np.searchsorted(distinct_indices, offsets), shingles[distinct_indices]


def minhash_signatures(offsets: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Return ``NUM_PERMUTATIONS`` MinHash values per set, or all zeros for an empty set."""
    non_empty = np.flatnonzero(np.diff(offsets))
    signatures = np.zeros((len(offsets) - 1, NUM_PERMUTATIONS), np.uint32)
    values = shingles.astype(np.uint32)
    set_starts = offsets[non_empty]
    min_hashes = [
        np.minimum.reduceat(values * a + b, set_starts)
        for a, b in zip(_HASH_MULTIPLIERS, _HASH_INCREMENTS)
    ]
    signatures[non_empty] = np.transpose(min_hashes)
    return signatures


def odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Hash each signature's values into buckets and pack the parities into ``SKETCH_WORDS`` words."""
    bit_indices = (mix64(signatures + _SALTS) % np.uint64(SKETCH_BITS)).view(np.int64)
    flat_indices = bit_indices + np.arange(len(signatures))[:, None] * SKETCH_BITS
    parities = (
        np.bincount(flat_indices.ravel(), minlength=len(signatures) * SKETCH_BITS) & 1
    )
    return np.packbits(parities).view(np.uint64).reshape(-1, SKETCH_WORDS)


def estimate_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the popcount of two XORed sketches."""
    odd_fraction = np.bitwise_count(left ^ right).sum(axis=-1) / SKETCH_BITS
    parity_bias = np.maximum(1 - 2 * odd_fraction, 1 / SKETCH_BITS)
    return np.maximum(1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log(parity_bias), 0)


def min_similarity_estimate(threshold: float) -> float:
    """Return the estimate below which a pair's true similarity is almost surely under ``threshold``."""
    minhash_variance = threshold * (1 - threshold) / NUM_PERMUTATIONS
    load = 8 * NUM_PERMUTATIONS * (1 - threshold) / SKETCH_BITS
    sketch_variance = (
        SKETCH_BITS * (math.expm1(load) - load) / (4 * NUM_PERMUTATIONS) ** 2
    )
    return threshold - _MARGIN_DEVIATIONS * math.sqrt(
        minhash_variance + sketch_variance
    )


@dataclass(frozen=True)
class Banding:
    """LSH banding: two sets are a candidate pair if all ``rows`` MinHash values match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_threshold(cls, threshold: float, max_miss_rate: float) -> "Banding":
        """Return the most selective banding that stays within ``max_miss_rate`` at ``threshold``."""
        candidates = (
            cls(NUM_PERMUTATIONS // rows, rows)
            for rows in range(NUM_PERMUTATIONS, 1, -1)
        )
        return next(
            (c for c in candidates if c.misses(threshold) <= max_miss_rate),
            cls(NUM_PERMUTATIONS, 1),
        )

    def misses(self, similarity: float) -> float:
        return (1 - similarity**self.rows) ** self.bands

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one 64-bit bucket key per band for each signature."""
        salted = mix64(signatures + _SALTS)[:, : self.bands * self.rows]
        return salted.reshape(-1, self.bands, self.rows).sum(axis=2).view(np.int64)
