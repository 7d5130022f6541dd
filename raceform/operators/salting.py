"""A lookup join that salts hot keys to handle skew.

Adaptive query execution detects skewed partitions by size in bytes, so it misses hot keys whose
rows compress well.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raceform.operators.joins import look_up
from raceform.operators.ordered import max_group_rows_per_task
from raceform.sources.scratch import materialize

_SALTS_PER_TASK = 4


def look_up_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    counted: DataFrame,
) -> DataFrame:
    """Like ``look_up``, but salt the keys that exceed the per-task row limit.

    The salt is a hash of ``salt_by``, which should vary within a hot key. Key frequencies come from
    ``counted``, a materialized table that only needs to approximate ``df`` and does not affect the
    result.
    """
    max_rows = max_group_rows_per_task(df.sparkSession, counted.count())
    hot_keys = counted.groupBy(*keys).count().filter(F.col("count") > max_rows)
    hot_keys = materialize(
        hot_keys.select(
            *keys, F.ceil(F.col("count") * _SALTS_PER_TASK / max_rows).alias("_n")
        )
    )
    # Safe to broadcast: there cannot be more hot keys than shuffle partitions.
    df, lookup_df = (
        look_up(side, F.broadcast(hot_keys), keys).fillna(1, "_n")
        for side in (df, lookup_df)
    )
    df = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.col("_n")))
    lookup_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_n") - 1))
    )
    return look_up(df.drop("_n"), lookup_df.drop("_n"), [*keys, "_salt"]).drop("_salt")
