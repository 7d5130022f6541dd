"""Null-safe joins, in which null keys match each other.

No broadcast hints are used. Spark broadcasts a side that is small enough, and otherwise adaptive
query execution (AQE) splits skewed partitions. AQE can only split a join that reads directly from
two shuffles, which null-safe keys ensure even when a side was just grouped by the join keys.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def look_up(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join a lookup table that is unique on ``keys``. Unmatched rows get nulls."""
    return join_on(rows, table, keys, "left")


def suffix_conflicting_columns(
    table: DataFrame, reserved_names: Iterable[str], suffix: str
) -> DataFrame:
    """Add ``suffix`` to columns that conflict with ``reserved_names``, ignoring case as Spark does."""
    reserved_names = {name.lower() for name in reserved_names}
    used_names = reserved_names | {name.lower() for name in table.columns}
    renames = {}
    for name in table.columns:
        if name.lower() in reserved_names:
            renames[name] = name + suffix
            while renames[name].lower() in used_names:
                renames[name] += suffix
    return table.withColumnsRenamed(renames)


def fill_nulls(rows: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Fill each column's nulls with its default, which may be a constant or an expression."""
    return rows.withColumns(
        {c: F.coalesce(c, F.lit(value)) for c, value in defaults.items()}
    )
