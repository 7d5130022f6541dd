"""Suffix array construction by merge sort, with logarithmic-time comparisons.

Polynomial prefix hashes give the hash of any substring in constant time. A binary search over them
finds the longest common prefix (LCP) of two suffixes, and the next byte determines their order. The
result is verified against the raw bytes, and a hash collision triggers a retry with another base.
"""

from itertools import count

import numpy as np

from raceform.llm.arrays import lengths_to_offsets, concat_ranges

MODULUS = 2**31 - 1


class HashedSuffixes:
    """Hash-based comparison of suffixes, where suffix ``i`` is ``data[starts[i]:ends[i]]``."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        base: int,
        modulus: int,
    ):
        self.data = data
        self.starts = starts
        self.lengths = ends - starts
        self.modulus = np.uint64(modulus)
        powers = np.ones(1, np.uint64)
        while len(powers) <= len(data):
            multiplier = np.uint64(pow(base, len(powers), modulus))
            powers = np.r_[
                powers,
                powers[: len(data) + 1 - len(powers)] * multiplier % self.modulus,
            ]
        self.prefix_hashes = lengths_to_offsets(data * powers[:-1], np.uint64)
        self.start_powers = powers[starts]

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each suffix pair, based on hash equality."""
        max_lcp = np.minimum(self.lengths[left], self.lengths[right])
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(int(max_lcp.max(initial=0)).bit_length())):
            candidate_lcp = np.minimum(lcp + (1 << bit), max_lcp)
            matches = self._hash(left, candidate_lcp, right) == self._hash(
                right, candidate_lcp, left
            )
            lcp[matches] = candidate_lcp[matches]
        return lcp

    def _hash(
        self, suffixes: np.ndarray, length: np.ndarray, other_suffixes: np.ndarray
    ) -> np.ndarray:
        """Hash each prefix, scaled by both suffixes' start powers so that the pair is comparable."""
        starts = self.starts[suffixes]
        hashes = (
            self.prefix_hashes[starts + length] - self.prefix_hashes[starts]
        ) % self.modulus
        return hashes * self.start_powers[other_suffixes] % self.modulus

    def symbol(self, suffixes: np.ndarray, offset: np.ndarray) -> np.ndarray:
        """Return the byte at ``offset`` in each suffix, or -1 past its end."""
        byte = self.data.take(self.starts[suffixes] + offset, mode="clip").astype(
            np.int16
        )
        return np.where(offset < self.lengths[suffixes], byte, -1)

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lcp = self.common_extension(left, right)
        return self.symbol(left, lcp) < self.symbol(right, lcp)

    def merge_sorted(self, group_offsets: np.ndarray) -> np.ndarray:
        """Return suffix indices sorted within each group. Each merge pass is vectorized."""
        group_sizes = np.diff(group_offsets)
        order = np.arange(len(self.starts))
        index_in_group = concat_ranges(0, group_sizes)
        for level in range(int(group_sizes.max(initial=1) - 1).bit_length()):
            width = 1 << level
            in_right_run = index_in_group & width > 0
            right = np.flatnonzero(in_right_run)
            index_in_run = index_in_group[right] % width
            # Binary search the left run for the insertion point of each suffix in the right run.
            low = right - index_in_run - width
            high = right - index_in_run
            while len(active := np.flatnonzero(low < high)):
                mid = (low[active] + high[active]) // 2
                is_less = self.precedes(order[right[active]], order[mid])
                high[active[is_less]] = mid[is_less]
                low[active[~is_less]] = mid[~is_less] + 1
            merged = np.full(len(order), -1)
            # Insertion points are out of order only after a collision, which verification catches.
            merged[np.maximum.accumulate(low) + index_in_run] = order[right]
            merged[merged < 0] = order[~in_right_run]
            order = merged
        return order

    def confirms(self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the raw bytes that every pair is in order and has exactly the given LCP."""
        prefixes = (
            self.data[concat_ranges(self.starts[side], lcp)] for side in (left, right)
        )
        next_left = self.symbol(left, lcp)
        next_right = self.symbol(right, lcp)
        return np.array_equal(*prefixes) and bool(
            ((next_left < next_right) | (next_left < 0)).all()
        )


def build_suffix_arrays(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    group_offsets: np.ndarray,
    modulus: int = MODULUS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of each group and each entry's LCP length with the previous entry.

    The first entry in a group has an LCP of -1. ``modulus`` must be a prime below 2**32.
    """
    non_first = np.flatnonzero(concat_ranges(0, np.diff(group_offsets)))
    for attempt in count():
        base = int(np.random.default_rng(attempt).integers(2, modulus))
        suffixes = HashedSuffixes(data, starts, ends, base, modulus)
        order = suffixes.merge_sorted(group_offsets)
        lcp = np.full(len(order), -1)
        lcp[non_first] = suffixes.common_extension(
            order[non_first - 1], order[non_first]
        )
        if suffixes.confirms(order[non_first - 1], order[non_first], lcp[non_first]):
            return order, lcp
