"""Sequence packing using the minimum bin slack heuristic (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so the packing plan is computed from a length histogram
whose size is bounded by the sequence capacity. A single plan therefore covers a corpus of any size,
and Spark assigns the pieces to its slots.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raceform.session import shuffle_partitions
from raceform.sources.scratch import materialize

_BUCKETS_PER_TASK = 4
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "last_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def solve_subset_sum(
    lengths: Sequence[int], counts: Mapping[int, int], capacity: int
) -> Counter:
    """Return the piece counts per length that best fill ``capacity`` without exceeding it.

    Bit ``s`` of ``sums`` is set if a subset of the pieces seen so far adds up to ``s``. ``lengths``
    must be sorted ascending. It is scanned longest first, stopping once an exact fit exists, which
    saves short pieces for the last sequences.
    """
    sums = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for index in reversed(range(bisect_right(lengths, capacity))):
        length = lengths[index]
        for _ in range(min(counts[length], capacity // length)):
            steps.append((length, sums))
            sums |= sums << length & capacity_mask
        if sums >> capacity:
            break
    selected, total = Counter(), sums.bit_length() - 1
    for length, prev_sums in reversed(steps):
        if not prev_sums >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def plan_sequences(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (piece counts per length) and the number of sequences using it.

    A pattern combines the longest remaining piece with the subset that best fills the rest of the
    sequence. It remains the best fit until its pieces run out, so it is computed once and reused.
    """
    remaining = Counter(counts)
    lengths = sorted(counts)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pattern = solve_subset_sum(lengths, remaining, capacity - longest)
        remaining[longest] += 1
        pattern[longest] += 1
        n_sequences = min(
            remaining[length] // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            remaining[length] -= count * n_sequences
            if not remaining[length]:
                lengths.remove(length)
        yield pattern, n_sequences


def _plan_placements(counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Build a table mapping rank ranges within each length to their sequences and offsets."""
    assigned = Counter()
    sequence_id = 0
    placements = []
    for pattern, n_sequences in plan_sequences(counts, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            rank_range = assigned[length] + 1, assigned[length] + count * n_sequences
            placements.append(
                dict(
                    zip(
                        _PLACEMENT_COLUMNS,
                        (length, *rank_range, sequence_id, count, offset),
                    )
                )
            )
            assigned[length] += count * n_sequences
            offset += count * length
        sequence_id += n_sequences
    return pa.Table.from_pylist(
        placements, pa.schema([(name, pa.int64()) for name in _PLACEMENT_COLUMNS])
    )


def _rank_within_length(df: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Add a 1-based ``rank`` within each length, hashing pieces into buckets to avoid skew.

    Each bucket holds only a fraction of one task's share of the pieces or tokens. This gives at
    most a few buckets per shuffle partition, plus one per length.
    """
    spark = df.sparkSession
    target_buckets = _BUCKETS_PER_TASK * shuffle_partitions(df.sparkSession)
    n_pieces = sum(counts.values())
    n_tokens = sum(length * n for length, n in counts.items())
    n_buckets = [
        math.ceil(target_buckets * n * max(1 / n_pieces, length / n_tokens))
        for length, n in counts.items()
    ]
    buckets_per_length = pa.table(
        {
            "length": pa.array(list(counts), pa.int64()),
            "n_lots": pa.array(n_buckets, pa.int64()),
        }
    )
    bucketed = df.join(F.broadcast(spark.createDataFrame(buckets_per_length)), "length")
    bucketed = bucketed.withColumn("lot", F.pmod("lottery", "n_lots"))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lot")
    ) - F.col("count")
    bucket_offsets = (
        bucketed.groupBy("length", "lot").count().withColumn("earlier", rank_offset)
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "lot").orderBy("lottery")
    )
    ranked = bucketed.withColumn("within", local_rank).join(
        F.broadcast(bucket_offsets), ["length", "lot"]
    )
    return ranked.withColumn("rank", F.col("earlier") + F.col("within"))


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row of ``pieces(doc_id, piece, length)``.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. Existing
    ``sequence_id`` and ``offset`` columns are replaced; all others pass through. Every row gets its
    own slot, including duplicates and rows with null IDs. Pieces of equal length are assigned by a
    hash of their IDs. Empty input produces empty output. Raises ``ValueError`` if a length is null
    or outside the range 1 to ``capacity``.
    """
    piece_hash = F.xxhash64(
        "doc_id", "piece", F.when(F.isnull("doc_id"), F.monotonically_increasing_id())
    )
    hashed_pieces = materialize(
        pieces.drop("sequence_id", "offset").select(
            "length", piece_hash.alias("lottery"), F.struct("*").alias("row")
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(hashed_pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    # Safe to broadcast: each pattern exhausts a length or leaves less than one sequence's worth,
    # so the size of the placement table depends on the capacity, not on the number of pieces.
    placements = F.broadcast(
        pieces.sparkSession.createDataFrame(_plan_placements(counts, capacity))
    )
    slot = F.col("rank") - F.col("first_rank")
    per_sequence = F.col("per_sequence")
    sequence_id = F.col("first_sequence") + F.call_function("div", slot, per_sequence)
    offset = F.col("first_offset") + slot % per_sequence * F.col("length")
    return (
        _rank_within_length(hashed_pieces, counts)
        .join(placements, "length")
        .filter(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
        .select("row.*", sequence_id.alias("sequence_id"), offset.alias("offset"))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list the pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
