"""Co-partitioned lookups that share a shuffle with the next step, so wide rows are shuffled once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raceform.operators.keyed import union_by_name
from raceform.operators.ordered import max_group_rows_per_task
from raceform.session import shuffle_partitions
from raceform.sources.formats import quoted

_BUCKET_COLUMNS = ("_lot_key", "_lot_part")


def look_up_copartitioned(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    partitioner: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Like ``look_up``, but preserve the partitioning that ``partitioner`` applies to both inputs.

    A join would repartition by all of the join keys. ``partitioner`` may partition by any of the
    keys, or by columns that it derives from them.
    """
    lookup_values = F.struct(
        *[quoted(name) for name in lookup_df.columns if name not in keys]
    )
    combined = union_by_name(
        df, lookup_df.select(*keys, lookup_values.alias("_offered"))
    )
    partitioned = partitioner(combined)
    key_window = Window.partitionBy(
        *[c for c in partitioned.columns if c not in combined.columns], *keys
    )
    return (
        partitioned.withColumn(
            "_found", F.first("_offered", ignorenulls=True).over(key_window)
        )
        .filter(F.isnull("_offered"))
        .select("*", "_found.*")
        .drop("_offered", "_found")
    )


@dataclass(frozen=True)
class Lots:
    """Bucketing by a numeric ``key``, with ``hot`` keys salted by a hash of ``spread_by``."""

    key: str
    spread_by: str
    hot: Sequence[int | None]
    n_parts: int

    @classmethod
    def of(cls, key: str, salt_by: str, *tables: DataFrame) -> "Lots":
        """Find the keys that exceed the per-task row limit across these materialized tables."""
        keys = union_by_name(*[table.select(key) for table in tables])
        spark, n_rows = keys.sparkSession, keys.count()
        max_rows = max_group_rows_per_task(spark, n_rows)
        # Safe to collect: there cannot be more hot keys than shuffle partitions.
        hot_key_counts = keys.groupBy(key).count().filter(F.col("count") > max_rows)
        hot_keys = (
            [row[key] for row in hot_key_counts.collect()] if n_rows > max_rows else []
        )
        return cls(key, salt_by, hot_keys, shuffle_partitions(spark))

    def look_up(
        self, df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Left join and partition by bucket. ``keys`` must include ``key`` and ``spread_by``."""
        salt = F.pmod(F.xxhash64(self.spread_by), self._parts())
        return look_up_copartitioned(
            df,
            lookup_df,
            keys,
            lambda combined: self._in_lots(combined, salt).repartition(
                *_BUCKET_COLUMNS
            ),
        )

    def look_up_shared(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Left join a table that is unique on ``key`` to bucketed rows without reshuffling them."""
        replicated = lookup_df.withColumn(
            "_part", F.explode(F.sequence(F.lit(0), self._parts() - 1))
        )
        replicated = self._in_lots(replicated, F.col("_part")).drop(self.key, "_part")
        return df.join(replicated, list(_BUCKET_COLUMNS), "left").drop(*_BUCKET_COLUMNS)

    def _parts(self) -> Column:
        key = F.col(self.key)
        is_hot = F.when(key.isNull(), None in self.hot).otherwise(key.isin(self.hot))
        return F.when(is_hot, self.n_parts).otherwise(1)

    def _in_lots(self, df: DataFrame, salt: Column) -> DataFrame:
        # A null-safe join would shuffle again, so encode null keys as zero with a negative salt.
        salt = F.when(F.isnull(self.key), -1 - salt).otherwise(salt).cast("int")
        return df.withColumns(
            dict(zip(_BUCKET_COLUMNS, (F.zeroifnull(self.key), salt)))
        )
