"""Detect benchmark contamination in training documents using winnowing.

Documents and benchmark items are fingerprinted with the minimum k-gram hash in each word window
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Identical windows select the same k-gram, so
joining on fingerprints has no false negatives. Each hit is then extended in both directions by
comparing the actual words, which eliminates false positives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raceform.llm.arrays import (
    to_list_array,
    to_struct_array,
    merge_spans,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    ensure_array,
    sliding_argmin,
)
from raceform.llm.batches import share, slice_by_weight, make_text_udf
from raceform.llm.tables import document_key, select_keyed_texts, text_column
from raceform.llm.words import ALPHANUMERIC, Words, ngram_hashes

WINDOW_WORDS = 10
BROADCAST_BYTES = 8 << 20

_MAX_HITS_PER_CHUNK = 1 << 17
_ROW_BYTES = 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Find word spans in ``docs(doc_id, text)`` matching a window of ``benchmark(item_id, text)``.

    Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters. A window is
    ``window`` consecutive words of an item, or the whole item if shorter. Returns one row per row
    of ``docs``, with ``doc_id``, ``n_words``, ``n_hit``, the matched ``spans`` (zero-based
    ``start``, exclusive ``end``) and the sorted, distinct ``item_ids`` of the matching items.

    A benchmark of up to ``broadcast_bytes`` is indexed once, broadcast and matched map-side to
    avoid a shuffle. Larger benchmarks use a Spark join. Both strategies give the same results.

    Null and empty texts have no words. Rows with null or duplicate ids are processed normally.
    Items with a null id still match but are omitted from ``item_ids``. An empty benchmark produces
    no matches.
    """
    hits_df = _with_hits(
        docs.select("doc_id", "text"), benchmark, window, broadcast_bytes
    )
    df = hits_df.select("row.doc_id", "hits.*")
    return df.withColumn(
        "item_ids", F.sort_array(F.array_distinct(F.array_compact("item_ids")))
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Drop documents in which ``find_contamination`` finds a match, preserving all columns."""
    hits_df = _with_hits(docs, benchmark, window, broadcast_bytes)
    return hits_df.filter(F.col("hits.n_hit") == 0).select("row.*")


def _with_hits(
    docs: DataFrame, benchmark: DataFrame, window: int, broadcast_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct, with its benchmark matches in ``hits``."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select("item_id", text_column())
    schema = (
        "struct<n_words: long, n_hit: long, spans: array<struct<start: long, end: long>>, "
        f"item_ids: array<{items.schema['item_id'].dataType.simpleString()}>>"
    )
    keyed_df = docs.select(F.struct("*").alias("row"), document_key().alias("doc"))
    text = F.col("row.text").cast("string")
    n_bytes = items.agg(
        F.sum(F.zeroifnull(F.octet_length("text")) + _ROW_BYTES)
    ).first()[0]
    if (n_bytes or 0) <= broadcast_bytes:
        table = items.toArrow()
        index = BenchmarkIndex(ensure_array(table["item_id"]), table["text"], window)
        broadcast_index = share(docs.sparkSession, index)
        match_udf = make_text_udf(
            lambda texts: broadcast_index.value.match(texts), schema
        )
        return keyed_df.select("row", match_udf(text).alias("hits"))

    def match_items(texts: pa.Array, candidates: pa.Array) -> pa.Array:
        batch = pa.Table.from_struct_array(candidates.flatten())
        batch = batch.group_by(batch.column_names, use_threads=False).aggregate([])
        return BenchmarkIndex(
            ensure_array(batch["item_id"]), batch["text"], window
        ).match(texts)

    joined_df = keyed_df.join(_candidate_items(docs, items, window), "doc", "left")
    return joined_df.select(
        "row", make_text_udf(match_items, schema)(text, "items").alias("hits")
    )


def _candidate_items(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Collect the benchmark ``items`` that share a fingerprint with each document."""
    word_count_udf = make_text_udf(
        lambda t: pa.array(Words.of(t, ALPHANUMERIC).counts), "long"
    )
    items = items.distinct().select(
        F.struct("item_id", "text").alias("item"),
        F.xxhash64("text").alias("wording"),
        F.least(word_count_udf("text"), F.lit(window)).alias("size"),
    )
    sizes = [
        row.size for row in items.select("size").distinct().collect() if row.size
    ] or [window]

    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        words = Words.of(texts, ALPHANUMERIC)
        hashes = words.hashes()
        positions, fingerprints = zip(*[winnow(words, hashes, size) for size in sizes])
        entries = to_struct_array(
            window=np.repeat(sizes, [len(p) for p in positions]),
            fingerprint=np.concatenate(fingerprints),
        )
        positions = np.concatenate(positions)
        order = np.argsort(positions, kind="stable")
        return to_list_array(
            np.searchsorted(positions[order], words.offsets), entries.take(order)
        )

    winnow_udf = make_text_udf(
        fingerprint_texts, "array<struct<window: long, fingerprint: long>>"
    )
    item_hashes = items.select("wording", "size", F.inline(winnow_udf("item.text")))
    item_hashes = item_hashes.filter(F.col("window") == F.col("size")).distinct()
    doc_hashes = select_keyed_texts(docs).select("doc", F.inline(winnow_udf("text")))
    pairs = (
        doc_hashes.join(item_hashes, ["window", "fingerprint"])
        .select("doc", "wording")
        .distinct()
    )
    return (
        pairs.join(items, "wording")
        .groupBy("doc")
        .agg(F.collect_list("item").alias("items"))
    )


def _gram_words(window: int) -> int:
    return (window + 1) // 2


def winnow(
    words: Words, hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and hash of each k-gram with the minimum hash in some window."""
    k = _gram_words(window)
    kgram_hashes = ngram_hashes(hashes, k)
    _, window_starts = words.window_starts(window)
    positions = sliding_argmin(kgram_hashes.astype(np.uint32), window - k + 1)[
        window_starts
    ]
    positions = positions[find_run_starts(positions)]
    return positions, kgram_hashes[positions].view(np.int64)


class BenchmarkIndex:
    """Fingerprint index of benchmark items, with one sorted array per window size."""

    def __init__(
        self, item_ids: pa.Array, texts: pa.Array | pa.ChunkedArray, window: int
    ):
        self.item_ids = item_ids
        self.words = Words.of(texts, ALPHANUMERIC)
        self.by_window: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        hashes = self.words.hashes()
        sizes = np.minimum(self.words.counts, window)
        for size in np.unique(sizes[sizes > 0]).tolist():
            positions, fingerprints = winnow(self.words, hashes, size)
            idx = np.flatnonzero(sizes[self.words.text_of(positions)] == size)
            # Deduplicate repeated passages within an item: one entry per context is enough.
            idx = idx[
                np.unique(self._surroundings(hashes, positions[idx], size), True)[1]
            ]
            idx = idx[np.argsort(fingerprints[idx])]
            self.by_window[size] = fingerprints[idx], positions[idx]

    def _surroundings(
        self, hashes: np.ndarray, positions: np.ndarray, window: int
    ) -> np.ndarray:
        """Hash each fingerprint's item index and all context words a match can extend over."""
        item_idx = self.words.text_of(positions)
        item_starts = self.words.offsets[item_idx]
        item_ends = self.words.offsets[item_idx + 1]
        acc = item_idx.astype(np.uint64)
        for step in range(_gram_words(window) - window, window):
            in_bounds = (positions + step >= item_starts) & (
                positions + step < item_ends
            )
            acc = (
                mix64(acc + np.uint64(1))
                + hashes.take(positions + step, mode="clip") * in_bounds
            )
        return acc

    def match(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count, matched word count, matched spans and item ids for each text."""
        words = Words.of(texts, ALPHANUMERIC)
        n_items = max(len(self.item_ids), 1)
        starts = ends = pair_keys = np.zeros(0, np.int64)
        for hit_starts, hit_ends, item_idx in self._shared_spans(words):
            # Shift positions by the document index so spans of adjacent documents are not merged.
            doc_idx = words.text_of(hit_starts)
            starts, ends = merge_spans(
                np.r_[starts, hit_starts + doc_idx], np.r_[ends, hit_ends + doc_idx]
            )
            pair_keys = np.union1d(pair_keys, doc_idx * n_items + item_idx)
        doc_range = np.arange(len(texts) + 1)
        doc_starts = words.offsets + doc_range
        offsets = np.searchsorted(starts, doc_starts)
        base = np.repeat(doc_starts[:-1], np.diff(offsets))
        item_ids = self.item_ids.take(pair_keys % n_items)
        return to_struct_array(
            n_words=words.counts,
            n_hit=np.diff(lengths_to_offsets(ends - starts)[offsets]),
            spans=to_list_array(
                offsets, to_struct_array(start=starts - base, end=ends - base)
            ),
            item_ids=to_list_array(
                np.searchsorted(pair_keys, doc_range * n_items), item_ids
            ),
        )

    def _shared_spans(
        self, words: Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Join on fingerprints and yield starts, ends and item indices of full-window matches."""
        hashes = words.hashes()
        for window, (item_fingerprints, item_positions) in self.by_window.items():
            positions, fingerprints = winnow(words, hashes, window)
            first_idx = np.searchsorted(item_fingerprints, fingerprints)
            is_hit = item_fingerprints.take(first_idx, mode="clip") == fingerprints
            positions = positions[is_hit]
            first_idx = first_idx[is_hit]
            counts = (
                np.searchsorted(item_fingerprints, fingerprints[is_hit], "right")
                - first_idx
            )
            for chunk in slice_by_weight(counts, _MAX_HITS_PER_CHUNK):
                doc_pos = np.repeat(positions[chunk], counts[chunk])
                item_pos = item_positions[
                    concat_ranges(first_idx[chunk], counts[chunk])
                ]
                left_steps = range(-1, _gram_words(window) - window - 1, -1)
                left = self._extend(words, doc_pos, item_pos, left_steps)
                right = self._extend(words, doc_pos, item_pos, range(window))
                valid = left + right >= window
                yield (doc_pos - left)[valid], (doc_pos + right)[
                    valid
                ], self.words.text_of(item_pos[valid])

    def _extend(
        self, words: Words, doc_pos: np.ndarray, item_pos: np.ndarray, steps: range
    ) -> np.ndarray:
        """Count consecutive words shared by the document and item along ``steps`` from each hit."""
        doc_idx = words.text_of(doc_pos)
        item_idx = self.words.text_of(item_pos)
        match_lengths = np.zeros(len(doc_pos), np.int64)
        active = np.arange(len(doc_pos))
        for step in steps:
            in_doc = words.text_of(doc_pos[active] + step) == doc_idx[active]
            active = active[
                in_doc
                & (self.words.text_of(item_pos[active] + step) == item_idx[active])
            ]
            doc_words = words.spellings(doc_pos[active] + step)
            is_match = pc.equal(
                doc_words, self.words.spellings(item_pos[active] + step)
            )
            active = active[is_match.to_numpy(zero_copy_only=False)]
            match_lengths[active] += 1
        return match_lengths
