"""Near-duplicate line removal using an exact set-similarity join in Spark SQL.

The join implements PPJoin (Xiao, Wang, Lin and Yu, 2008). With tokens globally ordered by ascending
frequency, two similar lines must share one of their first few tokens (prefix filter), have similar
sizes (length filter), and have enough tokens left from their first shared token (positional
filter). Candidate pairs are verified on the actual tokens. Token hashes are used only in the
filters, where a collision can cause a false positive but never a false negative.

One earlier match is enough to remove a line, which avoids enumerating all pairs in large clusters.
Exact duplicates are dropped first, and a semi-join prunes lines with no candidates. The rest are
compared with the earliest postings of their tokens, and only lines that are still unmatched are
compared with the remaining postings.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import pairwise
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raceform.llm.tables import (
    document_key,
    materialize_with_shuffle_cleanup,
    select_keyed_texts,
)
from raceform.operators.keyed import keep_first, top_n_per_key
from raceform.operators.sieve import prefilter_by_keys
from raceform.sources.scratch import materialize

JACCARD_THRESHOLD = 0.8

_FREQUENCY_BUCKETS = 1 << 20
_LEVELS_PER_DOUBLING = 2
# Hot tokens (about a million occurrences) are not probed, as one task would hold all their lines.
_CROWDED_LEVEL = 20 * _LEVELS_PER_DOUBLING
# Posting list depth searched in each early pass. The final pass searches the full lists.
_REACHES = (1, 32)
# Lines with this many tokens would saturate a single 64-bit parity bitmap, so they use four.
_LONG_LINE_TOKENS = 72
_QUARTER_PARITY_COLUMNS = ("parity_1", "parity_2", "parity_3")
_QUARTER_BOUNDARIES = (-(1 << 30), 0, 1 << 30)
_DIGEST_COLUMNS = ("digest_1", "digest_2")
_SIGNATURE_COLUMNS = ("size", "parity", *_QUARTER_PARITY_COLUMNS)


def dedupe_lines(docs: DataFrame, threshold: float = JACCARD_THRESHOLD) -> DataFrame:
    """Remove near-duplicate lines from ``docs(doc_id, text)``.

    Text is split on line feeds. Each line is lower-cased and split on spaces, tabs and carriage
    returns into a set of tokens. A line is removed if its Jaccard similarity with any earlier line,
    even a removed one, is at least ``threshold``. Lines are ordered by ``doc_id``, then by line
    number. Returns ``doc_id``, ``n_lines``, ``removed`` (zero-based line numbers) and the remaining
    ``text`` for each input row.

    Blank lines are always kept. A null text has no lines and stays null. Null ids sort last, and
    texts with the same id are ordered by hash. Duplicate rows count as one document and each gets
    the same result. Empty input produces empty output.
    """
    annotated = _with_removed_lines(docs.select("doc_id", "text"), threshold)
    n_lines = F.zeroifnull(F.array_size("lines")).alias("n_lines")
    return annotated.select(
        "row.doc_id", n_lines, "removed", _remaining_text().alias("text")
    )


def drop_repeated_lines(
    docs: DataFrame, threshold: float = JACCARD_THRESHOLD
) -> DataFrame:
    """Deduplicate ``text`` as in ``dedupe_lines`` and drop rows that lose all their tokens."""
    annotated = _with_removed_lines(docs, threshold)
    annotated = annotated.filter(
        F.isnotnull("standing") | ~_has_tokens(F.coalesce("text", F.lit("")))
    )
    deduped_row = F.col("row").withField("text", _remaining_text())
    return annotated.select(deduped_row.alias("row")).select("row.*")


@dataclass(frozen=True)
class _JaccardBounds:
    """Integer filter bounds for a Jaccard threshold expressed as the fraction ``least / of``."""

    least: int
    of: int

    def prefix_size(self, size: Column) -> Column:
        max_missing = F.call_function(
            "div", size.cast("long") * (self.of - self.least), F.lit(self.of)
        )
        return max_missing.cast("int") + 1

    def overlap_suffices(
        self, overlap: Column, left_size: Column, right_size: Column
    ) -> Column:
        total_size = left_size.cast("long") + right_size
        return overlap.cast("long") * (self.of + self.least) >= total_size * self.least

    def widest_partner(self, size: Column, position: Column) -> Column:
        """Return the maximum size of a match that lacks this line's first ``position`` tokens."""
        max_overlap = size.cast("long") - position
        max_total_size = F.call_function(
            "div", max_overlap * (self.of + self.least), F.lit(self.least)
        )
        return max_total_size - size

    def may_match(self) -> Column:
        """Check whether postings ``a`` and ``b`` can match if their lines share no rarer token.

        ``widest`` combines the length and positional filters.
        """
        sizes_compatible = (F.col("a.size") <= F.col("b.widest")) & (
            F.col("b.size") <= F.col("a.widest")
        )
        return self._few_differ(_pair_xor("parity")) & sizes_compatible

    def quarters_agree(self) -> Column:
        """Apply the bitmap filter to two long lines using all four parity bitmaps."""
        quarter_diffs = [_pair_xor(name) for name in _QUARTER_PARITY_COLUMNS]
        return self._few_differ(
            *quarter_diffs, _xor(_pair_xor("parity"), *quarter_diffs)
        )

    def _few_differ(self, *bitmap_diffs: Column) -> Column:
        """Filter on Hamming distance, a lower bound on the token sets' symmetric difference."""
        # Doubles represent these integers exactly and avoid an overflow check for every pair.
        hamming_distance = reduce(
            add, (F.bit_count(diff).cast("double") for diff in bitmap_diffs)
        )
        total_size = F.col("a.size").cast("double") + F.col("b.size")
        return hamming_distance * (self.of + self.least) <= total_size * (
            self.of - self.least
        )


def _xor(*bitmaps: Column) -> Column:
    return reduce(lambda acc, bitmap: acc.bitwiseXOR(bitmap), bitmaps)


def _pair_xor(col_name: str) -> Column:
    return _xor(F.col(f"a.{col_name}"), F.col(f"b.{col_name}"))


def _either_is_short() -> Column:
    return F.least("a.size", "b.size") < _LONG_LINE_TOKENS


def _with_removed_lines(docs: DataFrame, threshold: float) -> DataFrame:
    """Return each document as a ``row`` struct with its ``lines`` and ``removed`` line numbers."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be in (0, 1]")
    bounds = _JaccardBounds(*Fraction(threshold).limit_denominator().as_integer_ratio())
    retained = materialize_with_shuffle_cleanup(
        docs.sparkSession,
        lambda: _find_retained_lines(select_keyed_texts(docs), bounds),
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), document_key().alias("doc"))
    empty_array = F.array().cast("array<int>")
    nonblank_indices = F.array_compact(
        F.transform("lines", lambda line, i: F.when(_has_tokens(line), i))
    )
    return (
        keyed_docs.join(retained, "doc", "left")
        .withColumn("text", F.col("row.text").cast("string"))
        .withColumn("lines", F.split("text", "\n"))
        .withColumn(
            "removed",
            F.array_except(
                F.coalesce(nonblank_indices, empty_array),
                F.coalesce("standing", empty_array),
            ),
        )
    )


def _remaining_text() -> Column:
    retained_indices = F.array_except(F.transform("lines", lambda _, i: i), "removed")
    return F.array_join(
        F.transform(retained_indices, lambda i: F.get("lines", i)), "\n"
    )


def _has_tokens(text: Column) -> Column:
    """Check for non-blank text. The first byte usually decides, as separators sort below ``!``."""
    return (text >= "!") | (F.btrim(text, F.lit(" \t\r\n")) != "")


def _normalize_line(line_col: str) -> Column:
    """Lower-case a line and convert separators to spaces, avoiding a much slower regex split."""
    space_delimited = F.replace(
        F.replace(line_col, F.lit("\t"), F.lit(" ")), F.lit("\r"), F.lit(" ")
    )
    has_tab_or_cr = F.col(line_col).contains("\t") | F.col(line_col).contains("\r")
    return F.lower(F.when(has_tab_or_cr, space_delimited).otherwise(F.col(line_col)))


def _tokenize(line: Column | str) -> Column:
    return F.array_except(F.split(line, " "), F.array(F.lit("")))


def _find_retained_lines(texts: DataFrame, bounds: _JaccardBounds) -> DataFrame:
    """Return, per ``doc``, the line numbers of non-blank lines that match no earlier line."""
    lines = materialize(_build_signatures(_distinct_lines(texts), bounds))
    candidates = materialize(_with_shared_tokens(lines, bounds))
    candidate_lines = materialize(_fetch_candidate_lines(candidates, texts, lines))
    duplicate_ids = _find_duplicate_ids(candidates, candidate_lines, bounds)
    return _collect_per_document(
        lines.join(duplicate_ids, "id", "left_anti"), F.col("place.number"), "standing"
    )


def _find_duplicate_ids(
    candidates: DataFrame, candidate_lines: DataFrame, bounds: _JaccardBounds
) -> DataFrame:
    """Return the ``id`` of each candidate line that matches an earlier one."""
    duplicate_ids = candidates.select("id").limit(0)
    postings = _explode_postings(candidates)
    earliest = materialize(
        top_n_per_key(postings, ["token"], [F.asc("place")], max(_REACHES), "n")
    )
    for prev_depth, depth in pairwise((0, *_REACHES)):
        probes = _explode_postings(candidates.join(duplicate_ids, "id", "left_anti"))
        targets = earliest.filter(F.col("n").between(prev_depth + 1, depth))
        pairs = _candidate_pairs(probes, targets, bounds)
        duplicate_ids = duplicate_ids.union(
            materialize(_verify_pairs(pairs, candidate_lines, bounds))
        )
    pending_tokens = materialize(
        earliest.filter(F.col("n") == max(_REACHES)).select("token")
    )
    probes = _explode_postings(candidates.join(duplicate_ids, "id", "left_anti"))
    probes, targets = (
        side.join(pending_tokens, "token", "left_semi") for side in (probes, postings)
    )
    pairs = _candidate_pairs(probes, targets, bounds)
    return duplicate_ids.union(
        materialize(_verify_pairs(pairs, candidate_lines, bounds))
    )


def _collect_per_document(
    lines: DataFrame, value: Column, output_col: str
) -> DataFrame:
    grouped = lines.groupBy("place.text_hash", "place.id").agg(
        F.collect_list(value).alias(output_col)
    )
    return grouped.select(F.struct("id", "text_hash").alias("doc"), output_col)


def _hash_bucket(token_hash: Column) -> Column:
    return token_hash.bitwiseAND(_FREQUENCY_BUCKETS - 1)


def _token_frequency_levels(lines: DataFrame) -> Column:
    """Return an array of log-scaled token frequencies, with one byte per hash bucket.

    The array has a fixed size, so every task can sort its tokens locally without a shuffle.
    """
    tokens = lines.select(F.explode("hashes").alias("hash"))
    counts = tokens.groupBy(_hash_bucket(F.col("hash")).alias("id")).count()
    buckets = lines.sparkSession.range(_FREQUENCY_BUCKETS).join(counts, "id", "left")
    level = F.floor(F.log2(F.coalesce("count", F.lit(1))) * _LEVELS_PER_DOUBLING)
    sorted_entries = F.sort_array(
        F.collect_list((F.col("id") * 128 + level).cast("int"))
    )
    levels = F.transform(
        sorted_entries, lambda entry: entry.bitwiseAND(127).cast("byte")
    )
    return buckets.agg(levels).scalar()


def _parity_bitmap(hashes: Column) -> Column:
    """Build a 64-bit bitmap in which each hash toggles the bit indexed by its lowest six bits."""
    zero, one = (F.lit(n).cast("long") for n in (0, 1))
    return F.aggregate(
        hashes,
        zero,
        lambda acc, token_hash: _xor(
            acc, F.call_function("shiftleft", one, token_hash)
        ),
    )


def _with_parities(lines: DataFrame) -> DataFrame:
    """Add a ``parity`` bitmap of all ``hashes``, plus three per-quarter bitmaps for long lines.

    Each quarter of the hash range is sliced from the sorted hashes, so a hash is aggregated once.
    """
    is_long = F.col("size") >= _LONG_LINE_TOKENS
    with_boundaries = F.sort_array(
        F.concat("hashes", F.array(*map(F.lit, _QUARTER_BOUNDARIES)))
    )
    boundary_positions = F.array(
        *(F.array_position("bordered", boundary) for boundary in _QUARTER_BOUNDARIES)
    )
    split_points = [
        F.lit(0),
        *(F.get("cuts", i) for i in range(3)),
        F.size("bordered") + 1,
    ]
    quarters = [
        F.slice("bordered", low + 1, high - low - 1)
        for low, high in pairwise(split_points)
    ]
    first_parity, *other_parities = (
        _parity_bitmap(F.get("parts", i)) for i in range(4)
    )
    return (
        lines.withColumn("bordered", F.when(is_long, with_boundaries))
        .withColumn("cuts", boundary_positions.cast("array<int>"))
        .withColumn(
            "parts", F.when(is_long, F.array(*quarters)).otherwise(F.array("hashes"))
        )
        .withColumns(dict(zip(_QUARTER_PARITY_COLUMNS, other_parities)))
        .withColumn(
            "parity", _xor(first_parity, *map(F.zeroifnull, _QUARTER_PARITY_COLUMNS))
        )
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per ``line``, with a ``place`` sort key that orders earlier lines first."""
    lines = texts.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    sort_key = F.struct(F.isnull("doc.id").alias("nameless"), "doc.*", "number")
    return lines.select(sort_key.alias("place"), "line")


def _distinct_lines(texts: DataFrame) -> DataFrame:
    """Return the first ``place`` and the token ``hashes`` of each distinct normalized line."""
    lines = _explode_lines(texts).filter(_has_tokens(F.col("line")))
    hashed = lines.withColumn("line", _normalize_line("line")).select(
        *[F.xxhash64(F.lit(name), "line").alias(name) for name in _DIGEST_COLUMNS],
        "place",
        F.transform(_tokenize("line"), lambda token: F.hash(token)).alias("hashes"),
    )
    return keep_first(hashed, _DIGEST_COLUMNS, ["place"])


def _build_signatures(lines: DataFrame, bounds: _JaccardBounds) -> DataFrame:
    """Return each line's ``place``, ``prefix`` and signature columns, with a generated ``id``.

    Token counting and sorting reuse the same shuffle, so the texts are split only once.
    """

    def frequency_sort_key(token_hash: Column) -> Column:
        level = F.coalesce(
            F.get("levels", _hash_bucket(token_hash)), F.lit(0).cast("byte")
        )
        return F.shiftleft(level.cast("long"), 32) + token_hash

    # Reference the levels once, in the next projection, so they are inlined and not copied per row.
    tokens = F.sort_array(F.transform("hashes", frequency_sort_key))
    size = F.size("hashes")
    prefix = F.slice(tokens, 1, bounds.prefix_size(size))
    with_prefix = lines.withColumn("levels", _token_frequency_levels(lines)).select(
        "place", "hashes", prefix.alias("prefix"), size.alias("size")
    )
    line_id = F.monotonically_increasing_id().alias("id")
    return _with_parities(with_prefix).select(
        "place", "prefix", *_SIGNATURE_COLUMNS, line_id
    )


def _with_shared_tokens(lines: DataFrame, bounds: _JaccardBounds) -> DataFrame:
    """Return candidate lines, with the tokens that could be the first ``shared`` with a match.

    Pairs of long lines are joined separately, since only they need the per-quarter bitmaps. A long
    line takes part in both joins only if it could match a short line.
    """
    size = F.col("size").cast("long")
    hot_token_cutoff = _CROWDED_LEVEL << 32

    def filter_matching_postings(postings: DataFrame, condition: Column) -> DataFrame:
        probes = postings.filter(F.col("token") < hot_token_cutoff)
        # Referencing every column on both sides lets the self-join reuse one shuffle.
        join_condition = (F.col("a.token") == F.col("b.token")) & bounds.may_match()
        join_condition &= (F.col("a.id") != F.col("b.id")) & condition
        matched = probes.alias("a").join(probes.alias("b"), join_condition, "left_semi")
        return matched.select("id", "token", "widest")

    short_join_lines = lines.filter(size * bounds.least < _LONG_LINE_TOKENS * bounds.of)
    short_postings = _prefix_postings(short_join_lines, ["size", "parity"], bounds)
    long_postings = _prefix_postings(
        lines.filter(size >= _LONG_LINE_TOKENS), _SIGNATURE_COLUMNS, bounds
    )
    long_postings = long_postings.filter(F.col("widest") >= _LONG_LINE_TOKENS)
    hot_token_lines = lines.filter(
        _unsigned_token(F.element_at("prefix", -1)) >= hot_token_cutoff
    )
    return (
        filter_matching_postings(short_postings, _either_is_short())
        .union(filter_matching_postings(long_postings, bounds.quarters_agree()))
        .union(
            _prefix_postings(hot_token_lines, [], bounds).filter(
                F.col("token") >= hot_token_cutoff
            )
        )
        .groupBy("id")
        .agg(F.collect_list(F.struct("token", "widest")).alias("shared"))
        .join(lines.drop("prefix"), "id")
    )


def _unsigned_token(token: Column) -> Column:
    """Offset the token's hash into the unsigned range, which saves three sort passes."""
    return token + (1 << 31)


def _prefix_postings(
    lines: DataFrame, signature_cols: Sequence[str], bounds: _JaccardBounds
) -> DataFrame:
    """Return one posting per prefix ``token``, with its maximum match size in ``widest``."""
    postings = lines.select("*", F.posexplode("prefix").alias("position", "token"))
    max_match_size = bounds.widest_partner(F.col("size"), F.col("position"))
    postings = postings.withColumns(
        {"token": _unsigned_token(F.col("token")), "widest": max_match_size}
    )
    # These are never null, but a join would null-check materialized columns for every pair.
    return postings.select(
        *(F.zeroifnull(c).alias(c) for c in ("id", "token", "widest", *signature_cols))
    )


def _explode_postings(candidates: DataFrame) -> DataFrame:
    return candidates.select("id", "place", *_SIGNATURE_COLUMNS, F.inline("shared"))


def _fetch_candidate_lines(
    candidates: DataFrame, texts: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return each candidate's ``id`` and normalized ``line``, prefiltering to limit the shuffle."""
    prefiltered = prefilter_by_keys(
        _explode_lines(texts), candidates.select("place"), like=lines
    )
    candidate_lines = keep_first(prefiltered, ["place"], ["place"]).join(
        candidates.select("id", "place"), "place"
    )
    return candidate_lines.select("id", _normalize_line("line").alias("line"))


def _candidate_pairs(
    probes: DataFrame, targets: DataFrame, bounds: _JaccardBounds
) -> DataFrame:
    """Return ``(id, earlier)`` pairs passing the prefix, length, positional and bitmap filters."""
    join_condition = (F.col("a.token") == F.col("b.token")) & (
        F.col("b.place") < F.col("a.place")
    )
    join_condition &= bounds.may_match() & (
        _either_is_short() | bounds.quarters_agree()
    )
    pairs = probes.alias("a").join(targets.alias("b"), join_condition)
    return pairs.select("a.id", F.col("b.id").alias("earlier")).distinct()


def _verify_pairs(
    pairs: DataFrame, lines: DataFrame, bounds: _JaccardBounds
) -> DataFrame:
    """Return the ``id`` of each line that meets the Jaccard threshold with an earlier line."""
    earlier_lines = lines.select(
        F.col("id").alias("earlier"), F.col("line").alias("earlier_line")
    )
    line_pairs = pairs.join(lines.select("id", "line"), "id").join(
        earlier_lines, "earlier"
    )
    # A generator evaluates the token arrays once; a plain filter would split each line twice.
    token_sets = F.struct(
        _tokenize("line").alias("ours"), _tokenize("earlier_line").alias("theirs")
    )
    overlap = F.size(F.array_intersect("ours", "theirs"))
    return (
        line_pairs.select("id", F.inline(F.array(token_sets)))
        .filter(bounds.overlap_suffices(overlap, F.size("ours"), F.size("theirs")))
        .select("id")
        .distinct()
    )
