"""Exact order statistics, computed from value counts instead of sorting or pairing rows."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raceform.operators.joins import look_up
from raceform.operators.ordered import Slices, with_row_number, with_running_totals
from raceform.sources.scratch import materialize

# At this sample size, the true median falls outside these quantiles only once in millions of runs.
_BRACKET = (0.47, 0.53)
_MEDIAN_SAMPLE_SIZE = 10_000


def cumulative_value_counts(
    rows: DataFrame, keys: Sequence[str], value_col: str, counts: Mapping[str, Column]
) -> DataFrame:
    """Aggregate ``counts`` per group and distinct value, adding running totals ordered by value."""
    aggregates = [count.alias(name) for name, count in counts.items()]
    value_counts = materialize(rows.groupBy(*keys, value_col).agg(*aggregates))
    return with_running_totals(
        value_counts, Slices.of(value_counts, keys, [value_col]), list(counts)
    )


def exact_medians(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute each column's median per group: the mean of the middle values, or null if it has none.

    Unlike Spark's ``median``, this does not collect all of a group's distinct values in one task.
    """
    values = F.array(*[F.col(column).cast("double") for column in columns])
    unpivoted = rows.select(*keys, F.posexplode(values).alias("_column", "_value"))
    value_counts = cumulative_value_counts(
        unpivoted.filter(F.col("_value").isNotNull()),
        [*keys, "_column"],
        "_value",
        {"n": F.count("*")},
    )
    n_below = F.col("n_before")
    n_total = F.col("n_total")
    middle = value_counts.filter(
        (2 * n_below <= n_total) & (2 * (n_below + F.col("n")) >= n_total)
    )
    return middle.groupBy(*keys).agg(
        *[
            F.avg(F.when(F.col("_column") == i, F.col("_value"))).alias(column)
            for i, column in enumerate(columns)
        ]
    )


def column_medians(
    rows: DataFrame, columns: Sequence[str], n_rows: int
) -> dict[str, float | None]:
    """Compute global ``exact_medians`` of a materialized table of ``n_rows`` with far less shuffle.

    Bounds on each median are estimated from a sample, and values outside them are mapped to +/-
    infinity. This preserves a median within the bounds. A non-finite median shows that the bounds
    missed, and is recomputed from the original values.
    """
    sample = rows.sample(min(1.0, _MEDIAN_SAMPLE_SIZE / max(1, n_rows)), seed=0)
    bracketed = {
        name: F.when(F.col(name) < bounds[0], -math.inf)
        .when(F.col(name) > bounds[1], math.inf)
        .otherwise(F.col(name))
        for name, bounds in zip(
            columns, sample.approxQuantile(list(columns), _BRACKET, 0.002)
        )
        if bounds
    }
    medians = exact_medians(rows.withColumns(bracketed), columns).first().asDict()
    retry_cols = [
        name for name, median in medians.items() if not math.isfinite(median or 0)
    ]
    return medians | (
        exact_medians(rows, retry_cols).first().asDict() if retry_cols else {}
    )


def with_rank(
    rows: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add each row's rank by ``value`` in its group, as in SQL ``RANK``. ``rows`` is read twice."""
    rows = rows.withColumn("_value", value)
    ranks = cumulative_value_counts(rows, keys, "_value", {"n": F.count("*")}).select(
        *keys, "_value", (F.col("n_before") + 1).alias(output_col)
    )
    return look_up(rows, ranks, [*keys, "_value"]).drop("_value")


def class_counts_by_score(
    rows: DataFrame,
    keys: Sequence[str],
    score: str,
    is_positive: Column,
    weight: Column | int = 1,
) -> DataFrame:
    """Count the positive and negative rows at each score, as input for ``pair_counts``."""
    counts = {
        "positives": F.sum(F.when(is_positive, weight).otherwise(0)),
        "negatives": F.sum(F.when(~is_positive, weight).otherwise(0)),
    }
    return cumulative_value_counts(rows, keys, score, counts)


def pair_counts(dtype: str) -> list[Column]:
    """Return aggregates over ``class_counts_by_score`` that count all (positive, negative) pairs.

    ``n_right`` counts concordant pairs, in which the positive has the higher score, and ``n_tied``
    counts pairs with equal scores.
    """
    positives = F.col("positives").cast(dtype)
    return [
        F.sum(positives * F.col("negatives_total")).alias("n_pairs"),
        F.sum(positives * F.col("negatives_before")).alias("n_right"),
        F.sum(positives * F.col("negatives")).alias("n_tied"),
    ]


def concordance(
    rows: DataFrame, keys: Sequence[str], score: str, outcome: str
) -> DataFrame:
    """Per group, count the pairs with different outcomes and how many are concordant with ``score``.

    Pairs are never enumerated. The distinct outcomes are ranked, and any two ranks have exactly one
    most significant differing bit. For each bit, rows that share all higher bits therefore form a
    lower and a higher class, and ``pair_counts`` over those classes counts every pair exactly once.
    This takes O(n log n) work, distributed across tasks. ``rows`` is read twice.
    """
    outcomes = materialize(rows.select(*keys, outcome).distinct())
    outcomes = with_row_number(
        outcomes, Slices.of(outcomes, keys, [outcome]), "_nth", "_of"
    )
    top_bit = F.length(F.bin(F.col("_of") - 1)) - 1
    by_bit = (
        look_up(rows, outcomes, [*keys, outcome])
        .withColumn("_bit", F.explode(F.sequence(F.lit(0), top_bit)))
        .withColumn("_upper", F.expr("shiftright(_nth - 1, _bit)"))
        .withColumn("_shared", F.shiftright("_upper", 1))
    )
    class_counts = class_counts_by_score(
        by_bit, [*keys, "_bit", "_shared"], score, F.col("_upper") % 2 == 1
    )
    return (
        class_counts.groupBy(*keys)
        .agg(*pair_counts("long"))
        .filter(F.col("n_pairs") > 0)
    )
