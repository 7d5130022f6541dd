"""Approximate each driver's expected wins against a field without enumerating driver pairs.

A field's strengths are interpolated onto a coarse grid, so drivers are compared with a few grid
points instead of every opponent. Field size then only affects a sum, which Spark computes with
partial aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raceform.operators.joins import join_on

# A field is a whole race or a group of tied drivers, whose wins are subtracted from the race total.
FIELD_KEYS = ["sked_id", "is_tie", "place"]

# The interpolation error in a pairwise win probability is less than this factor * spacing ** 4.
_GRID_ERROR_FACTOR = 0.0035

# Above this grid size, it is cheaper to evaluate only at grid points than for every driver.
_SMALL_GRID_POINTS = 80


def choose_grid(strength_range: float, tolerance: float) -> tuple[float, bool]:
    """Return the grid spacing and whether to approximate wins from the nearest grid point."""
    spacing = (tolerance / _GRID_ERROR_FACTOR) ** 0.25
    return spacing, strength_range / spacing > _SMALL_GRID_POINTS


def expected_wins(
    members: DataFrame, strength_range: float, tolerance: float
) -> DataFrame:
    """Compute each driver's ``expected_wins`` and its ``variance`` across all their fields.

    ``members`` has one row per field and driver, with ``strength`` values spanning at most about
    ``strength_range``. Each pairwise win probability is accurate to within ``tolerance``.
    Self-comparisons are included.
    """
    spacing, use_nearest = choose_grid(strength_range, tolerance)
    evaluate = _approximate_from_nearest_point if use_nearest else _evaluate_all_points
    sign = F.when(F.col("is_tie"), -1).otherwise(1)
    return (
        evaluate(members, _grid_density(members, spacing), spacing)
        .groupBy("driver_id")
        .agg(
            F.sum(sign * F.col("wins")).alias("expected_wins"),
            F.sum(sign * F.col("slope")).alias("variance"),
        )
    )


def _grid_density(members: DataFrame, spacing: float) -> DataFrame:
    """Sum drivers' Lagrange weights at their four nearest grid points into ``rivals`` per field."""
    grid_pos = F.col("strength") / spacing
    nearest_four = F.array(*[F.floor(grid_pos) + offset for offset in (-1, 0, 1, 2)])
    distance = F.abs(grid_pos - F.col("point"))
    third_factor = F.when(distance < 1, (1 + distance) / 2).otherwise(
        (3 - distance) / 6
    )
    lagrange_weight = (1 - distance) * (2 - distance) * third_factor
    exploded_df = members.withColumn("point", F.explode(nearest_four))
    return exploded_df.groupBy(*FIELD_KEYS, "point").agg(
        F.sum(lagrange_weight).alias("rivals")
    )


def _wins_and_derivatives(lead: Column) -> dict[str, Column]:
    """Return expected wins against ``rivals`` and three derivatives w.r.t. the strength lead."""
    p = 1 / (1 + F.exp(-lead))
    slope = F.col("rivals") * p * (1 - p)
    return {
        "wins": F.col("rivals") * p,
        "slope": slope,
        "bend": slope * (1 - 2 * p),
        "twist": slope * (1 - 6 * p * (1 - p)),
    }


def _evaluate_all_points(
    members: DataFrame, density: DataFrame, spacing: float
) -> DataFrame:
    lead = F.col("strength") - F.col("point") * spacing
    return join_on(members, density, FIELD_KEYS, "inner").withColumns(
        _wins_and_derivatives(lead)
    )


def _approximate_from_nearest_point(
    members: DataFrame, density: DataFrame, spacing: float
) -> DataFrame:
    terms = _wins_and_derivatives((F.col("nearest") - F.col("point")) * spacing)
    derivatives_df = (
        density.select(*FIELD_KEYS, F.col("point").alias("nearest"))
        .join(density, FIELD_KEYS)
        .groupBy(*FIELD_KEYS, "nearest")
        .agg(*[F.sum(term).alias(name) for name, term in terms.items()])
    )
    snapped_df = members.withColumn(
        "nearest", F.floor(F.col("strength") / spacing + 0.5)
    )
    offset = F.col("strength") - F.col("nearest") * spacing
    taylor = F.col("wins") + offset * (
        F.col("slope") + offset / 2 * (F.col("bend") + offset / 3 * F.col("twist"))
    )
    return join_on(
        snapped_df, derivatives_df, [*FIELD_KEYS, "nearest"], "inner"
    ).withColumn("wins", taylor)
