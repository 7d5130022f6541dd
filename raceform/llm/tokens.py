"""Tokenization of documents into pieces that each fit in a training sequence."""

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from raceform.llm.arrays import (
    to_binary_array,
    unpack_binary_array,
    unpack_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from raceform.llm.batches import map_batches, share, iter_text_slices
from raceform.llm.tables import text_column
from raceform.llm.words import byte_classes, span_hashes

TOKEN_TYPE = np.dtype("<u4")

_SLICE_BYTES = 1 << 21
_ENCODE_BATCH_BYTES = 1 << 16
_REMEMBERED_WORDS = 600_000
_LETTER, _PUNCTUATION = 1, 2
_ASCII_CLASSES = byte_classes(rb"[a-z]", rb"[!-/:-@\[-`{-~]")
_PROBE_TEXT = "It's 10 O'Clock,\tisn't it?!\n  Déjà vu. Yes"


class _WordEncodingCache:
    """A cache of word encodings, stored in flat arrays at about 50 bytes per word."""

    def __init__(self):
        self.words = pa.array([""])
        self.encodings = pa.array([b""])
        # Lookup index: sorted word hashes and their row indices.
        self.hashes = np.zeros(1, np.uint64)
        self.rows = np.zeros(1, np.int32)

    def recall(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the encodings of distinct ``words``, encoding and caching any misses."""
        if len(self.rows) > _REMEMBERED_WORDS:
            self._keep_earliest(_REMEMBERED_WORDS * 3 // 4)
        offsets, data = unpack_binary_array(words, np.uint8)
        hashes = span_hashes(data, offsets[:-1], np.diff(offsets))
        positions = np.searchsorted(self.hashes, hashes)
        row_indices = self.rows.take(positions, mode="clip")
        misses = np.flatnonzero(pc.not_equal(self.words.take(row_indices), words))
        misses = misses[np.argsort(hashes[misses])]
        row_indices[misses] = len(self.rows) + np.arange(len(misses))
        self.encodings = pa.concat_arrays([self.encodings, encode(words.take(misses))])
        self.words = pa.concat_arrays([self.words, words.take(misses)])
        self.hashes = np.insert(self.hashes, positions[misses], hashes[misses])
        self.rows = np.insert(self.rows, positions[misses], row_indices[misses])
        return self.encodings.take(row_indices)

    def _keep_earliest(self, count: int) -> None:
        """Evict all but the oldest ``count`` words, since words first seen later tend to be rare."""
        self.words, self.encodings = self.words[:count], self.encodings[:count]
        self.hashes, self.rows = (
            self.hashes[self.rows < count],
            self.rows[self.rows < count],
        )


class TextEncoder:
    """An encoder that loads a ``tokenizers`` file and appends ``end_id`` to each document.

    ``by_word`` encodes each distinct word once and caches the result, which is several times
    faster. It requires a tokenizer that ignores case and whitespace and never merges a letter with
    the punctuation that follows it.
    """

    def __init__(self, path: str, end_id: int, by_word: bool = False):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.end_id, self.by_word = end_id, by_word
        self._marks = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self._memory = _WordEncodingCache()
        probe = pa.array([_PROBE_TEXT])
        if by_word and self._encode_words(probe) != self._encode_whole(probe):
            raise ValueError(f"{path} does not encode words on their own")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and the flattened token ids, with ``end_id`` after each text."""
        texts = texts.cast(pa.string()).fill_null("")
        use_cache = np.full(len(texts), self.by_word)
        for special_token in self._marks:
            # Special tokens must match exactly, so they cannot be lowercased or split.
            use_cache &= ~pc.match_substring(texts, special_token).to_numpy(
                zero_copy_only=False
            )
        cacheable_texts = texts.filter(use_cache)
        other_texts = texts.filter(~use_cache)
        encoded_parts = self._encode_words(cacheable_texts), self._encode_whole(
            other_texts
        )
        original_order = np.argsort(np.argsort(~use_cache, kind="stable"))
        offsets, token_ids = unpack_binary_array(
            pa.concat_arrays(encoded_parts).take(original_order), TOKEN_TYPE
        )
        return offsets + np.arange(len(offsets)), np.insert(
            token_ids, offsets[1:], self.end_id
        )

    def _encode_whole(self, texts: pa.Array) -> pa.BinaryArray:
        # Default to single-threaded tokenization because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoded_batches = [pa.array([], pa.binary())]
        for row_slice in iter_text_slices(texts, _ENCODE_BATCH_BYTES):
            batch_texts = texts[row_slice].to_numpy(zero_copy_only=False).tolist()
            encodings = self.tokenizer.encode_batch_fast(
                batch_texts, add_special_tokens=False
            )
            offsets, token_ids = unpack_list_array(
                pa.array([e.ids for e in encodings], pa.list_(pa.uint32()))
            )
            encoded_batches.append(
                to_binary_array(offsets, token_ids.to_numpy().astype(TOKEN_TYPE))
            )
        return pa.concat_arrays(encoded_batches)

    def _encode_words(self, texts: pa.Array) -> pa.BinaryArray:
        text_offsets, words = _pretokenize(texts)
        dict_array = words.dictionary_encode()
        encodings = self._memory.recall(dict_array.dictionary, self._encode_whole)
        offsets, token_ids = unpack_binary_array(encodings, TOKEN_TYPE)
        codes = dict_array.indices.to_numpy().astype(np.intp)
        lengths = np.diff(offsets)[codes]
        return to_binary_array(
            lengths_to_offsets(lengths)[text_offsets],
            token_ids[concat_ranges(offsets[codes], lengths)],
        )


def _pretokenize(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Lowercase, then split on whitespace and where punctuation follows a letter (ASCII only)."""
    offsets, text_bytes = unpack_binary_array(texts, np.uint8)
    lowercased = text_bytes.tobytes().lower()
    char_classes = np.frombuffer(lowercased.translate(_ASCII_CLASSES), np.uint8)
    split_points = (
        np.flatnonzero(
            (char_classes[:-1] == _LETTER) & (char_classes[1:] == _PUNCTUATION)
        )
        + 1
    )
    spaced_bytes = np.insert(
        np.frombuffer(lowercased, np.uint8), split_points, ord(" ")
    )
    spaced_texts = to_binary_array(
        offsets + np.searchsorted(split_points, offsets), spaced_bytes
    ).view(pa.string())
    return unpack_list_array(pc.ascii_split_whitespace(spaced_texts))


def tokenize_into_pieces(
    docs: DataFrame, encoder: TextEncoder, max_tokens: int
) -> DataFrame:
    """Tokenize each ``text`` and split it into pieces of ``max_tokens`` tokens plus any remainder.

    Returns one row per piece: ``doc_id``, the zero-based ``piece`` index, its ``start`` and
    ``length`` within the document's tokens, and the token ``ids`` as little-endian uint32 values.
    A null or empty text yields one piece containing only the end id. Rows with a null or duplicate
    ``doc_id`` are processed like any other.
    """
    if max_tokens < 1:
        raise ValueError("a piece must hold at least one token")
    shared_encoder = share(docs.sparkSession, encoder)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
                offsets, token_ids = shared_encoder.value.encode(
                    batch["text"][row_slice]
                )
                n_pieces = -(-np.diff(offsets) // max_tokens)
                doc_indices = offsets_to_parent_indices(lengths_to_offsets(n_pieces))
                piece_indices = concat_ranges(0, n_pieces)
                piece_offsets = np.r_[
                    offsets[doc_indices] + piece_indices * max_tokens, len(token_ids)
                ]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": piece_indices * max_tokens,
                        "length": np.diff(piece_offsets),
                        "ids": to_binary_array(piece_offsets, token_ids),
                    }
                )
            # Each slice reallocates the cache arrays, and the pool would retain the freed memory.
            pa.default_memory_pool().release_unused()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return map_batches(docs.select("doc_id", text_column()), tokenize_batches, schema)
