"""Vectorized tokenization and word n-gram hashing on UTF-8 bytes."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from raceform.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    unpack_binary_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    ensure_array,
)

_LANE_BYTES = 8


def byte_classes(*patterns: bytes) -> bytes:
    """Map each byte value to the 1-based index of its first matching pattern, or 0 if none match.

    A word is a maximal run of bytes in the same nonzero class. The space byte must be in class 0.
    """
    return bytes(
        next(
            (
                i
                for i, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([value]))
            ),
            0,
        )
        for value in range(256)
    )


NON_WHITESPACE = byte_classes(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_classes(rb"[0-9a-z\x80-\xFF]")


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(_LANE_BYTES, np.uint8)])
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    n_lanes = (lengths + _LANE_BYTES - 1) // _LANE_BYTES
    lane_offsets = concat_ranges(0, n_lanes) * _LANE_BYTES
    remaining = np.repeat(lengths, n_lanes) - lane_offsets
    excess_bits = (np.maximum(_LANE_BYTES - remaining, 0) * 8).view(np.uint64)
    lane_values = lanes[np.repeat(starts, n_lanes) + lane_offsets] << excess_bits
    prefix_sums = lengths_to_offsets(
        mix64(lane_values + remaining.view(np.uint64) * GOLDEN_RATIO_64), np.uint64
    )
    return np.diff(prefix_sums[lengths_to_offsets(n_lanes)])


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` hashes, indexed by its start position."""
    count = max(len(hashes) - size + 1, 0)
    ngrams = hashes[:count].copy()
    for offset in range(1, size):
        ngrams *= GOLDEN_RATIO_64
        ngrams += hashes[offset : offset + count]
    return mix64(ngrams)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, where word ``i`` is ``data[starts[i]:ends[i]]``.

    ``offsets`` delimits each text's words. In ``data``, ASCII letters are lowercased and each text
    is padded with a space on both sides.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, class_table: bytes) -> "Words":
        """Tokenize texts using a ``byte_classes`` lookup table. Null texts produce no words."""
        binary = ensure_array(texts).cast(pa.binary()).fill_null(b"")
        padded = pc.binary_join_element_wise(b"", binary, b"", b" ")
        text_offsets, raw_bytes = unpack_binary_array(padded, np.uint8)
        lowered = raw_bytes.tobytes().lower()
        class_ids = np.frombuffer(lowered.translate(class_table), np.uint8)
        boundaries = np.flatnonzero(class_ids[1:] != class_ids[:-1]) + 1
        start_idx = np.flatnonzero(class_ids[boundaries] != 0)
        starts = boundaries[start_idx]
        data = np.frombuffer(lowered, np.uint8)
        return cls(
            data,
            starts,
            boundaries[start_idx + 1],
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends - self.starts)

    def window_starts(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and start indices for all ``size``-word windows in each text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return lengths_to_offsets(counts), concat_ranges(self.offsets[:-1], counts)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def spellings(self, positions: np.ndarray) -> pa.BinaryArray:
        lengths = self.ends[positions] - self.starts[positions]
        return to_binary_array(
            lengths_to_offsets(lengths),
            self.data[concat_ranges(self.starts[positions], lengths)],
        )
