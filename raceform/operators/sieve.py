"""Bloom filters that avoid shuffling rows which a merge or join cannot affect.

The relevant keys are added to a size-bounded Bloom filter, which is broadcast. Rows that do not
match it bypass the shuffle. Matches may be false positives, so they still go through the exact
operation: a saturated filter increases shuffle volume but never changes the result.

These functions read ``rows`` several times, so pass materialized tables or cheap views of them.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raceform.operators.joins import join_on
from raceform.operators.ordered import max_group_rows_per_task
from raceform.sources.scratch import materialize

# Maximum number of 64-bit words in a Bloom filter, which also caps the rows broadcast.
_WORDS = 1 << 20

# Up to this multiple of the small-group row limit, a plain shuffle is cheaper than a Bloom filter.
_SMALL_TABLE_GROUPS = 10


def _is_small(rows: DataFrame) -> bool:
    return rows.count() <= _SMALL_TABLE_GROUPS * max_group_rows_per_task(
        rows.sparkSession, 0
    )


def _word(key_hash: Column) -> Column:
    return F.shiftright(key_hash, 12).bitwiseAND(_WORDS - 1)


def _bloom_mask(key_hash: Column) -> Column:
    """Return the mask of the two bits that represent a key in its word."""
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first, second = (
        F.call_function("shiftleft", F.lit(1).cast("long"), n) for n in bit_positions
    )
    return first.bitwiseOR(second)


def _split_by_bloom_filter(
    rows: DataFrame, key_sets: Sequence[Sequence[str]], hashes: Iterable[DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for any key set's ``hashes`` and definite non-matches."""
    rows = rows.withColumn("_marked", F.lit(False))
    is_candidate = F.col("_marked")
    for keys, hash_df in zip(key_sets, hashes):
        words = hash_df.groupBy(_word(F.col("_hash")).alias("_word"))
        bitmap = materialize(
            words.agg(F.bit_or(_bloom_mask(F.col("_hash"))).alias("_bits"))
        )
        key_hash = F.xxhash64(*keys)
        rows = rows.join(F.broadcast(bitmap), _word(key_hash) == F.col("_word"), "left")
        might_contain = F.zeroifnull("_bits").bitwiseAND(
            _bloom_mask(key_hash)
        ) == _bloom_mask(key_hash)
        rows = rows.withColumn("_marked", is_candidate | might_contain).drop(
            "_word", "_bits"
        )
    return rows.filter(is_candidate).drop("_marked"), rows.filter(~is_candidate).drop(
        "_marked"
    )


def resolve_duplicates(
    rows: DataFrame,
    key_sets: Sequence[Sequence[str]],
    resolve: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute ``resolve(rows)``, where ``resolve`` only affects rows with duplicate keys.

    For rows known to be unique on all ``key_sets``, only the key hashes are shuffled, and any
    columns that ``resolve`` adds are null.
    """
    if _is_small(rows):
        return resolve(rows)
    counts = [
        rows.groupBy(F.xxhash64(*keys).alias("_hash")).count() for keys in key_sets
    ]
    candidates, unique_rows = _split_by_bloom_filter(
        rows, key_sets, [df.filter(F.col("count") > 1) for df in counts]
    )
    return resolve(candidates).unionByName(unique_rows, allowMissingColumns=True)


def _split_by_keys(rows: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    # Cast the keys first: equal numbers only have equal hashes if their types match.
    types = dict(rows.dtypes)
    key_hash = F.xxhash64(*[F.col(key).try_cast(types[key]) for key in keys_df.columns])
    return _split_by_bloom_filter(
        rows, [keys_df.columns], [keys_df.select(key_hash.alias("_hash"))]
    )


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, *, like: DataFrame | None = None
) -> DataFrame:
    """Prefilter ``rows`` before a join, keeping at least all rows that match a key in ``keys_df``.

    Pass a materialized table of similar size as ``like`` so that ``rows`` is read only once.
    """
    return (
        rows
        if _is_small(rows if like is None else like)
        else _split_by_keys(rows, keys_df)[0]
    )


def anti_join_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no matching key in ``keys_df``. Null keys compare equal."""
    if _is_small(rows):
        return join_on(rows, keys_df, keys_df.columns, "left_anti")
    candidates, unmatched = _split_by_keys(rows, keys_df)
    return join_on(candidates, keys_df, keys_df.columns, "left_anti").union(unmatched)
