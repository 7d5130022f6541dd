"""Exact substring deduplication across a corpus, using bounded-size suffix arrays.

Each sliding window of the minimum length has an *anchor*: its minimizer, the short n-gram with the
smallest hash. Identical windows therefore have the same anchor at the same offset. Consecutive
windows that share an anchor form a *segment* (``stretch`` in the schemas). Segments whose anchor
occurs only once are filtered out before their bytes are shuffled. The segments for each anchor are
then sorted twice using ``suffixes``: by the suffix starting at the anchor, and by the reversed text
before it. Two windows are equal if and only if they fall in the same run in both sort orders.

Identical segments are deduplicated before sorting. A skewed anchor with too many distinct segments
is split recursively, keyed on longer substrings shared by subsets of its windows, until every group
fits in one task.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raceform.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    unpack_binary_array,
    unpack_list_array,
    merge_spans,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_starts,
    sliding_argmin,
)
from raceform.llm.batches import (
    SLICE_BYTES,
    map_batches,
    slice_by_weight,
    make_text_udf,
    iter_text_slices,
)
from raceform.llm.suffixes import build_suffix_arrays
from raceform.llm.tables import materialize_with_shuffle_cleanup, select_keyed_texts
from raceform.llm.words import span_hashes
from raceform.operators.joins import join_on
from raceform.session import shuffle_partitions
from raceform.sources.scratch import materialize, materialize_steps

MIN_BYTES = 200
GROUP_ROWS = 8192

_GRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PARTS_PER_SPLIT = 4
# A segment spans ``size`` bytes from ``start``, with its anchor at offset ``lead``. In periodic
# text it also represents its overlapping copies, which cover another ``tail`` bytes.
_SEGMENT_SCHEMA = "group long, start long, size long, lead long, tail long"
_REMOVAL_RESULT_SCHEMA = (
    "struct<spans: array<struct<start: long, end: long>>, kept: binary>"
)


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, group_rows: int = GROUP_ROWS
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes. All occurrences are removed, including repeats within a text
    and overlapping ones, but a match never spans two texts. For each row of ``docs(doc_id, text)``,
    returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (0-based ``start``, exclusive
    ``end``) and the remaining bytes as ``kept``, which may contain partial characters. Each task
    sorts about ``group_rows`` segments at a time; this setting does not affect the result.

    Null texts are treated as empty. Rows with null or duplicate IDs are evaluated by their own text,
    and identical rows count as duplicates of each other. Empty input produces empty output.
    """
    if min_bytes < 1 or group_rows < 1:
        raise ValueError("the minimum length and the group size must be positive")
    spark = docs.sparkSession
    processor = _WindowProcessor(min_bytes)
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = select_keyed_texts(docs).withColumn("text", text_bytes)

    def find_spans_per_doc() -> DataFrame:
        segments = materialize_steps(
            spark, lambda: _find_candidate_segments(texts, processor)
        )
        spans = _find_repeated_spans(
            segments, processor, processor.anchor_places, group_rows
        )
        span_set = F.collect_set(F.struct("start", "end")).alias("found")
        return spans.groupBy(F.col("owner").alias("doc")).agg(span_set)

    with_spans = texts.join(
        materialize_with_shuffle_cleanup(spark, find_spans_per_doc), "doc", "left"
    )
    removal_result = make_text_udf(_remove_spans, _REMOVAL_RESULT_SCHEMA)(
        "text", "found"
    ).alias("remains")
    n_bytes = F.length("text").cast("long").alias("n_bytes")
    deduplicated = with_spans.select(
        F.col("doc.id").alias("doc_id"), n_bytes, removal_result
    )
    return deduplicated.select("doc_id", "n_bytes", "remains.*")


@dataclass(frozen=True)
class _WindowProcessor:
    """Executor-side operations on sliding windows of ``size`` bytes."""

    size: int

    @property
    def anchor_bytes(self) -> int:
        """Anchor length: the largest power of two up to a quarter of the window size."""
        return 1 << max((self.size // 4).bit_length() - 1, 0)

    @property
    def anchor_places(self) -> int:
        return self.size - self.anchor_bytes + 1

    def find_stretches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                offsets, data = unpack_binary_array(batch["text"][row_slice], np.uint8)
                for chunk_start in range(0, len(data) - self.size + 1, SLICE_BYTES):
                    chunk = data[
                        chunk_start : chunk_start + SLICE_BYTES + self.size - 1
                    ]
                    segments = self._stretches_in(
                        chunk, np.clip(offsets - chunk_start, 0, len(chunk))
                    )
                    text_indices = (
                        np.searchsorted(
                            offsets, segments["start"] + chunk_start, "right"
                        )
                        - 1
                    )
                    segments["start"] += chunk_start - offsets[text_indices]
                    yield pa.record_batch(
                        {"doc": batch["doc"][row_slice].take(text_indices), **segments}
                    )

    def _stretches_in(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> dict[str, np.ndarray]:
        hashes = (data + np.uint32(1)) * _GRAM_HASH_MULTIPLIER
        for power in range(self.anchor_bytes.bit_length() - 1):
            first_half = hashes[: -(1 << power)]
            hashes = (
                (first_half ^ first_half >> 15) + hashes[1 << power :]
            ) * _GRAM_HASH_MULTIPLIER
        window_starts = concat_ranges(
            text_offsets[:-1], np.maximum(np.diff(text_offsets) - self.size + 1, 0)
        )
        window_anchors = sliding_argmin(hashes, self.anchor_places)[window_starts]
        run_starts = find_run_starts(window_anchors)
        starts = window_starts[run_starts]
        anchors = window_anchors[run_starts]
        strides = np.diff(np.r_[run_starts, len(window_starts)])
        sizes = strides + self.size - 1
        anchor_hashes = span_hashes(
            data, anchors, np.full(len(anchors), self.anchor_bytes)
        )

        # Periodic text yields one segment per period, so collapse consecutive identical segments.
        is_repeat = ~np.isin(starts, text_offsets)
        is_repeat[1:] &= (np.diff(anchor_hashes) == 0) & (np.diff(sizes) == 0)
        for stride in np.unique(strides[is_repeat]).tolist():
            mismatch_cumsum = lengths_to_offsets(data[stride:] != data[:-stride])
            candidates = np.flatnonzero(is_repeat & (strides == stride))
            prev_starts = starts[candidates] - stride
            is_repeat[candidates] = (
                mismatch_cumsum[prev_starts + sizes[candidates]]
                == mismatch_cumsum[prev_starts]
            )
        retained = np.flatnonzero(~is_repeat)
        return {
            "group": anchor_hashes[retained].view(np.int64),
            "start": starts[retained],
            "size": sizes[retained],
            "lead": (anchors - starts)[retained],
            "tail": np.add.reduceat(strides * is_repeat, retained),
        }

    def find_repeats(self, segments: pa.Table) -> pa.Table:
        """Return the spans of each segment covered by windows duplicated within the same group."""
        segments = segments.sort_by("group")
        offsets, data = unpack_binary_array(segments["bytes"], np.uint8)
        leads = segments["lead"].to_numpy()
        has_duplicates = segments["copies"].to_numpy() > 1
        anchors, n_bytes = offsets[:-1] + leads, len(data)
        group_offsets = np.r_[find_run_starts(segments["group"].to_numpy()), len(leads)]
        forward = build_suffix_arrays(data, anchors, offsets[1:], group_offsets)
        backward = build_suffix_arrays(
            data[::-1].copy(), n_bytes - anchors, n_bytes - offsets[:-1], group_offsets
        )

        # Identify each window by its lead: the number of its bytes that precede the anchor.
        min_leads = leads - (np.diff(offsets) - self.size)
        repeat_starts = []
        for lead in range(self.anchor_places):
            candidates = np.flatnonzero((min_leads <= lead) & (lead <= leads))
            run_keys = _suffix_run_ids(*backward, lead) * len(leads) + _suffix_run_ids(
                *forward, self.size - lead
            )
            _, inverse, counts = np.unique(
                run_keys[candidates], return_inverse=True, return_counts=True
            )
            candidates = candidates[(counts[inverse] > 1) | has_duplicates[candidates]]
            # Shift each segment by its index so that spans from adjacent segments are not merged.
            repeat_starts.append(anchors[candidates] - lead + candidates)
        starts = np.concatenate(repeat_starts)
        starts, ends = merge_spans(starts, starts + self.size)
        shifted_offsets = offsets[:-1] + np.arange(len(leads))
        segment_indices = np.searchsorted(shifted_offsets, starts, "right") - 1
        spans = {
            "from": starts - shifted_offsets[segment_indices],
            "to": ends - shifted_offsets[segment_indices],
        }
        return pa.table({"stretch": segments["stretch"].take(segment_indices), **spans})


def _suffix_run_ids(
    order: np.ndarray, lcp: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Return a run ID per suffix, shared by those whose first ``prefix_length`` bytes match."""
    run_ids = np.empty(len(order), np.int64)
    run_ids[order] = np.cumsum(lcp < prefix_length) - 1
    return run_ids


def _find_candidate_segments(
    texts: DataFrame, processor: _WindowProcessor
) -> DataFrame:
    """Return segments whose anchor repeats, with their bytes and document key (``owner``)."""
    doc_type = texts.schema["doc"].dataType.simpleString()
    segments = materialize(
        map_batches(
            texts, processor.find_stretches, f"doc {doc_type}, {_SEGMENT_SCHEMA}"
        )
    )
    anchor_counts = segments.groupBy("group").agg(
        F.sum(_occurrence_count()).alias("copies")
    )
    candidates = materialize(
        join_on(
            segments, anchor_counts.filter(F.col("copies") > 1), ["group"], "left_semi"
        )
        .groupBy("doc")
        .agg(F.collect_set(F.struct(segments.columns[1:])).alias("wanted"))
    )
    schema = f"owner {doc_type}, {_SEGMENT_SCHEMA}, bytes binary"
    with_bytes = map_batches(
        texts.join(candidates, "doc"), _extract_segment_bytes, schema
    )
    return with_bytes.withColumns(
        {"copies": _occurrence_count(), "stretch": _digest("bytes")}
    ).drop("size")


def _occurrence_count() -> Column:
    return F.when(F.col("tail") > 0, 2).otherwise(1)


def _digest(column: str) -> Column:
    return F.unhex(F.substring(F.sha2(column, 256), 1, 32))


def _extract_segment_bytes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text_offsets, data = unpack_binary_array(batch["text"], np.uint8)
        offsets, segments = unpack_list_array(batch["wanted"])
        text_indices = offsets_to_parent_indices(offsets)
        starts = text_offsets[text_indices] + segments.field("start").to_numpy()
        # Sort by position so that overlapping segments are adjacent and compress well.
        order = np.argsort(starts)
        segments = segments.take(order)
        starts = starts[order]
        sizes = segments.field("size").to_numpy()
        for row_slice in slice_by_weight(sizes, SLICE_BYTES):
            content = to_binary_array(
                lengths_to_offsets(sizes[row_slice]),
                data[concat_ranges(starts[row_slice], sizes[row_slice])],
            )
            rows = pa.RecordBatch.from_struct_array(segments[row_slice]).append_column(
                "bytes", content
            )
            yield rows.add_column(
                0, "owner", batch["doc"].take(text_indices[row_slice])
            )


def _find_repeated_spans(
    segments: DataFrame, processor: _WindowProcessor, band_width: int, group_rows: int
) -> DataFrame:
    """Return ``owner``, ``start`` and ``end`` for repeated spans in a materialized segment table.

    Within a group, anchors occur at up to ``band_width`` distinct offsets in their windows.
    """
    spark = segments.sparkSession
    unique_segments = materialize(
        segments.groupBy("group", "stretch", "lead", "bytes").agg(
            F.sum("copies").alias("copies")
        )
    )
    skewed_groups = (
        unique_segments.groupBy("group").count().filter(F.col("count") > group_rows)
    )
    skewed_groups = materialize(skewed_groups.filter(F.lit(band_width > 1)))
    n_buckets = max(
        unique_segments.count() // group_rows + 1, 4 * shuffle_partitions(spark)
    )
    spans = materialize(
        unique_segments.join(skewed_groups, "group", "left_anti")
        .withColumn("lot", F.pmod("group", F.lit(n_buckets)).cast("int"))
        .repartitionById(shuffle_partitions(spark), "lot")
        .groupBy("lot")
        .applyInArrow(
            lambda bucket: processor.find_repeats(bucket),
            "stretch binary, `from` long, `to` long",
        )
    )
    if not skewed_groups.isEmpty():
        band_width = -(-band_width // _PARTS_PER_SPLIT)
        subsegments = _split_segments(
            unique_segments.join(skewed_groups, "group", "left_semi"),
            processor,
            band_width,
        )
        spans = spans.union(
            materialize_steps(
                spark,
                lambda: _find_repeated_spans(
                    materialize(subsegments), processor, band_width, group_rows
                ),
            )
        )
    return segments.join(spans, "stretch").select(
        "owner",
        (F.col("start") + F.col("from")).alias("start"),
        (F.col("start") + F.col("to") + F.col("tail")).alias("end"),
    )


def _split_segments(
    segments: DataFrame, processor: _WindowProcessor, band_width: int
) -> DataFrame:
    """Split segments by grouping their windows into bands of ``band_width`` anchor offsets.

    All windows in a band share a substring much longer than the anchor, which is hashed with the
    band number to form the new group key.
    """
    window_size = processor.size
    lead = F.col("lead")
    band = F.col("band")
    min_lead = lead - (F.length("bytes") - window_size)
    bands = F.sequence(F.floor(min_lead / band_width), F.floor(lead / band_width))
    band_low = band * band_width
    band_high = F.least(band_low + band_width, F.lit(processor.anchor_places)) - 1
    low = F.greatest(band_low, min_lead)
    high = F.least(band_high, lead)

    def slice_bytes(start: Column, length: Column) -> Column:
        return F.substring("bytes", (start + 1).cast("int"), length.cast("int"))

    subsegments = segments.withColumn("band", F.explode(bands)).select(
        F.col("stretch").alias("owner"),
        F.xxhash64(
            band, slice_bytes(lead - band_low, window_size - (band_high - band_low))
        ).alias("group"),
        (lead - high).alias("start"),
        high.alias("lead"),
        F.lit(0).alias("tail"),
        slice_bytes(lead - high, window_size + high - low).alias("bytes"),
        "copies",
    )
    return subsegments.withColumn("stretch", _digest("bytes"))


def _remove_spans(texts: pa.Array, found: pa.Array) -> pa.Array:
    """Merge each text's spans in ``found`` and concatenate the bytes outside them."""
    text_offsets, data = unpack_binary_array(texts, np.uint8)
    offsets, spans = unpack_list_array(found)
    shifted_offsets = text_offsets + np.arange(len(text_offsets))
    base_offsets = shifted_offsets[offsets_to_parent_indices(offsets)]
    starts, ends = merge_spans(
        *(spans.field(bound).to_numpy() + base_offsets for bound in ("start", "end"))
    )
    offsets = np.searchsorted(starts, shifted_offsets)
    text_indices = offsets_to_parent_indices(offsets)
    boundaries = np.r_[
        0,
        np.column_stack([starts - text_indices, ends - text_indices]).ravel(),
        len(data),
    ]
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    merged = to_struct_array(
        start=starts - shifted_offsets[text_indices],
        end=ends - shifted_offsets[text_indices],
    )
    return to_struct_array(
        spans=to_list_array(offsets, merged),
        kept=to_binary_array(
            text_offsets - lengths_to_offsets(ends - starts)[offsets], data[keep_mask]
        ),
    )
