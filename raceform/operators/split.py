"""Ordered train/test splits, with earlier rows used for training and later rows for testing."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raceform.operators.keyed import ascending
from raceform.operators.ordered import SLICE, Slices, sort_key, with_row_number

TRAIN_FRACTION = 0.8


def _to_fraction(train_fraction: float) -> Fraction:
    if not 0 < train_fraction < 1:
        raise ValueError("the training share must lie between 0 and 1")
    return Fraction(train_fraction).limit_denominator(10_000)


def ordered_split(
    df: DataFrame, slices: Slices, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Add the ``row_pos`` and ``split_name`` columns.

    The first ``floor(train_fraction * n)`` rows of each group are 'train' and the rest are 'test'.
    """
    numerator, denominator = _to_fraction(train_fraction).as_integer_ratio()
    is_train = F.col("row_pos") * denominator <= F.col("_n") * numerator
    return (
        with_row_number(df, slices, "row_pos", "_n")
        .withColumn("split_name", F.when(is_train, "train").otherwise("test"))
        .drop("_n")
    )


@dataclass(frozen=True)
class TrainingEnd:
    """The number of training rows in ``ordered_split``, and the last one's sort key as JSON."""

    n_rows: int
    last: str | None

    @classmethod
    def of(
        cls, df: DataFrame, order: Sequence[str], train_fraction: float = TRAIN_FRACTION
    ) -> "TrainingEnd":
        """Find the train/test boundary without a global sort.

        Per-slice row counts identify the slice that contains the boundary, and only that slice is
        sorted.
        """
        order_df = df.select(*order)
        slices = Slices.of(order_df, [], order)
        slice_sizes = dict(slices.assign(order_df).groupBy(SLICE).count().collect())
        n_rows = remaining = int(
            _to_fraction(train_fraction) * sum(slice_sizes.values())
        )
        if not n_rows:
            return cls(0, None)
        for slice_id in sorted(slice_sizes):
            if remaining <= slice_sizes[slice_id]:
                break
            remaining -= slice_sizes[slice_id]
        sorted_slice = (
            slices.only(order_df, slice_id)
            .repartition(1)
            .sortWithinPartitions(*ascending(order))
        )
        return cls(
            n_rows,
            sorted_slice.limit(remaining)
            .agg(F.to_json(F.max(slices.position())))
            .first()[0],
        )

    def condition(self, df: DataFrame, order: Sequence[str]) -> Column:
        """Return a predicate that selects the training rows without a shuffle."""
        if self.last is None:
            return F.lit(False)
        row_key = sort_key(order)
        return row_key <= F.from_json(
            F.lit(self.last), df.select(row_key).schema[0].dataType
        )
