"""Skew-resistant row numbers, running totals and rolling windows.

A plain window sorts each group in a single task, which fails when the group is a placeholder
driver, an open event or the entire table. Here such groups are range-partitioned by sort order into
consecutive *slices*. Each slice is its own window partition and receives only what it needs from
earlier slices: their totals or their last few rows.

Slice boundaries are sampled, but they only affect load balancing. Results are always exact.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from raceform.operators.joins import look_up
from raceform.operators.keyed import ascending, descending, top_n_per_key, union_by_name
from raceform.session import shuffle_partitions
from raceform.sources.scratch import materialize

# Groups of up to this many rows are never worth splitting across tasks.
SMALL_GROUP_SETTING = "spark.raceform.smallGroupRows"
SMALL_GROUP_ROWS = 40_000

_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 32

# Takes a window spec and returns the expressions to compute over it, keyed by column name.
WindowColumns = Callable[[WindowSpec], dict[str, Column]]

SLICE = "_slice"
_TASK = "_task"


def max_group_rows_per_task(spark: SparkSession, n_rows: int) -> int:
    """Return the maximum rows of one group that a task should process, for a table of ``n_rows``."""
    small_group_rows = int(spark.conf.get(SMALL_GROUP_SETTING, str(SMALL_GROUP_ROWS)))
    return max(small_group_rows, n_rows // shuffle_partitions(spark))


def sort_key(columns: Sequence[str]) -> Column:
    """Build a struct that sorts by ``columns`` in ascending order with nulls last."""
    fields = [field for name in columns for field in (F.isnull(name), F.col(name))]
    return F.struct(*[field.alias(f"p{i}") for i, field in enumerate(fields)])


def _group_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(sort_key(keys))


@dataclass(frozen=True)
class Slices:
    """Range boundaries that split large groups, for data grouped by ``keys`` and sorted by ``order``.

    ``cuts`` is a materialized single-row table holding the ``n_cuts`` sorted boundary keys in
    ``positions`` and their group hashes in ``groups``. There are at most about four boundaries per
    shuffle partition, regardless of table size. Omit them for groups that are known to be small.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame | None = None
    n_cuts: int = 0

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> "Slices":
        """Compute boundaries for the groups in ``df`` that exceed the per-task row limit.

        This scans ``df`` twice, so it should be materialized. It only needs to approximate the
        table being sliced, e.g. the same rows before deduplication.
        """
        n_rows = df.count()
        max_rows = max_group_rows_per_task(df.sparkSession, n_rows)
        if n_rows <= max_rows:
            return cls(keys, order)
        fraction = min(1.0, _SLICES_PER_TASK * _SAMPLES_PER_SLICE / max_rows)
        stride = max(1, round(max_rows * fraction / _SLICES_PER_TASK))
        window = Window.partitionBy("group").orderBy("position")
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        boundaries = materialize(
            df.select(*keys, *order)
            .sample(fraction, seed=0)
            .select(
                _group_hash(keys).alias("group"),
                sort_key([*keys, *order]).alias("position"),
            )
            .withColumns(
                {"n": F.row_number().over(window), "of": F.count("*").over(full_frame)}
            )
            .filter((F.col("of") > max_rows * fraction) & (F.col("n") % stride == 0))
            .agg(
                F.sort_array(F.collect_list("position")).alias("positions"),
                F.collect_set("group").alias("groups"),
            )
        )
        return cls(
            keys, order, boundaries, boundaries.select(F.size("positions")).first()[0]
        )

    def position(self) -> Column:
        return sort_key([*self.keys, *self.order])

    def _cut(self, index: Column | int) -> Column:
        """Return the boundary at ``index``, or null if it is out of range.

        A scalar subquery keeps the boundary list out of the query plan.
        """
        return F.get(self.cuts.select("positions").scalar(), index)

    def only(self, df: DataFrame, slice_id: int) -> DataFrame:
        """Filter ``df`` to a single slice."""
        if slice_id > 0:
            df = df.filter(self.position() >= self._cut(slice_id - 1))
        if slice_id < self.n_cuts:
            df = df.filter(self.position() < self._cut(slice_id))
        return df

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE``, the number of boundaries at or before each row.

        This is a binary search with one projection per step, which keeps it in generated code.
        Do not filter on the result: Spark would inline every step into the filter. Use ``only``.
        """
        df = df.withColumns({"_position": self.position(), SLICE: F.lit(0)})
        for power in reversed(range(self.n_cuts.bit_length())):
            at_or_after = self._cut(F.col(SLICE) + (2**power - 1)) <= F.col("_position")
            df = df.withColumn(
                SLICE, F.col(SLICE) + F.when(at_or_after, 2**power).otherwise(0)
            )
        return df.drop("_position")

    def of_cut_groups(self, df: DataFrame) -> DataFrame:
        """Return only the rows of split groups, with their ``SLICE``."""
        groups = F.broadcast(self.cuts.select(F.explode("groups").alias("_group")))
        return self.assign(
            df.join(groups, _group_hash(self.keys) == F.col("_group"), "left_semi")
        )

    def with_windows(
        self, sliced: DataFrame, build_columns: WindowColumns
    ) -> DataFrame:
        """Add window columns computed per group and slice."""
        if not self.n_cuts:
            group_window = Window.partitionBy(*self.keys).orderBy(
                *ascending(self.order)
            )
            return sliced.withColumns(build_columns(group_window))
        # Assign a group's slices round-robin, which balances partitions better than hashing.
        n_partitions = shuffle_partitions(sliced.sparkSession)
        partition_id = F.pmod(
            F.hash(sort_key(self.keys)).cast("long") + F.col(SLICE), F.lit(n_partitions)
        )
        partitioned = sliced.withColumn(
            _TASK, partition_id.cast("int")
        ).repartitionById(n_partitions, _TASK)
        window = Window.partitionBy(*self.keys, SLICE, _TASK).orderBy(
            *ascending(self.order)
        )
        return partitioned.withColumns(build_columns(window)).drop(_TASK)


def with_running_totals(
    df: DataFrame, slices: Slices, count_cols: Sequence[str]
) -> DataFrame:
    """For each count column, add its sum over the group's preceding rows and over the whole group.

    The new columns are ``<count>_before`` and ``<count>_total``. The sort key must be unique within
    a group. If any group is split, ``df`` is read twice.
    """

    def build_totals(window: WindowSpec, suffix: str = "") -> dict[str, Column]:
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {
            f"{name}_{scope}{suffix}": F.coalesce(F.sum(name).over(frame), F.lit(0))
            for name in count_cols
            for scope, frame in (("before", preceding_frame), ("total", full_frame))
        }

    result = slices.with_windows(slices.assign(df), build_totals)
    if slices.n_cuts:
        # The offsets have at most two rows per boundary, so are safe to window by group and broadcast.
        cross_slice_totals = build_totals(
            Window.partitionBy(*slices.keys).orderBy(SLICE), "_across"
        )
        offsets = (
            slices.of_cut_groups(df)
            .groupBy(*slices.keys, SLICE)
            .agg(*[F.sum(name).alias(name) for name in count_cols])
            .withColumns(cross_slice_totals)
            .drop(*count_cols)
        )
        combined = {}
        for name in count_cols:
            before, total = f"{name}_before", f"{name}_total"
            combined[before] = F.col(before) + F.coalesce(f"{before}_across", F.lit(0))
            combined[total] = F.coalesce(f"{total}_across", total)
        result = look_up(result, F.broadcast(offsets), [*slices.keys, SLICE])
        result = result.withColumns(combined).drop(*cross_slice_totals)
    return result.drop(SLICE)


def with_row_number(
    df: DataFrame, slices: Slices, output_col: str, group_size_col: str | None = None
) -> DataFrame:
    """Number each group's rows from 1, and optionally add the number of rows in the group."""
    counted = with_running_totals(df.withColumn("_row", F.lit(1)), slices, ["_row"])
    new_columns = {output_col: F.col("_row_before") + 1}
    if group_size_col:
        new_columns[group_size_col] = F.col("_row_total")
    return counted.withColumns(new_columns).drop("_row", "_row_before", "_row_total")


@dataclass(frozen=True)
class RollingAggregate:
    """Spec for output column ``name``: ``aggregate`` of ``source`` over up to ``span`` rows."""

    name: str
    aggregate: Callable[[Column], Column]
    source: str
    span: int


def with_rolling_aggregates(
    df: DataFrame, slices: Slices, specs: Sequence[RollingAggregate]
) -> DataFrame:
    """Add each rolling aggregate, computed over the rows immediately preceding a row in its group.

    If any group is split, ``df`` is materialized because it is read twice, so drop unused columns
    before calling this.
    """
    if slices.n_cuts:
        df = materialize(df)

    def build_aggregates(window: WindowSpec) -> dict[str, Column]:
        return {
            spec.name: spec.aggregate(F.col(spec.source)).over(
                window.rowsBetween(-spec.span, -1)
            )
            for spec in specs
        }

    sliced = slices.assign(df).withColumn("_lent", F.lit(False))
    if slices.n_cuts:
        overlap = _add_overlap_rows(df, slices, max(spec.span for spec in specs))
        required_cols = sorted(
            {*slices.keys, *slices.order, *(spec.source for spec in specs)}
        )
        sliced = union_by_name(
            sliced, overlap.select(*required_cols, SLICE, F.lit(True).alias("_lent"))
        )
    return (
        slices.with_windows(sliced, build_aggregates)
        .filter(~F.col("_lent"))
        .drop("_lent", SLICE)
    )


def _add_overlap_rows(df: DataFrame, slices: Slices, lookback: int) -> DataFrame:
    """Copy the preceding ``lookback`` rows into each slice, even if they span several slices."""
    desc_order = descending(slices.order)
    tails = top_n_per_key(
        slices.of_cut_groups(df), [*slices.keys, SLICE], desc_order, lookback, "_n"
    )
    # A group now has at most ``lookback`` rows per slice, few enough for one window partition.
    group_window = Window.partitionBy(*slices.keys)
    last_target_slice = F.coalesce(
        F.lead(SLICE, lookback).over(group_window.orderBy(*ascending(slices.order))),
        F.max(SLICE).over(group_window),
    )
    return (
        tails.withColumn("_last", last_target_slice)
        .filter(F.col("_last") > F.col(SLICE))
        .withColumn(SLICE, F.explode(F.sequence(F.col(SLICE) + 1, "_last")))
    )


def latest_rolling_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    specs: Sequence[RollingAggregate],
) -> DataFrame:
    """Return one row per group, with the rolling aggregates that its next row would receive."""
    lookback = max(spec.span for spec in specs)
    recent = top_n_per_key(df, keys, descending(order), lookback, "_age")
    return recent.groupBy(*keys).agg(
        *[
            spec.aggregate(
                F.when(F.col("_age") <= spec.span, F.col(spec.source))
            ).alias(spec.name)
            for spec in specs
        ]
    )
