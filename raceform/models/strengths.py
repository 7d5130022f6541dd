"""Fit Bradley-Terry strengths from all pairwise comparisons (duels) between a race's finishers.

A beats B with probability ``1 / (1 + exp(sB - sA))``. The strengths minimise the negative
log-likelihood plus an L2 penalty of half their sum of squares, so at the optimum each driver's wins
minus their expected wins equal their strength.

Pairs are never enumerated: wins are derived from counts per finishing position. For expected wins,
small races are bucketed once, and each iteration sends only driver strengths to the buckets. Large
races are distributed across all tasks. Both paths use the grid approximation in ``duels``.
"""

import logging
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raceform.errors import RaceformError
from raceform.models import duels
from raceform.models.fields import compute_bucket_wins
from raceform.operators.joins import join_on, look_up
from raceform.operators.statistics import cumulative_value_counts
from raceform.session import shuffle_partitions
from raceform.sources.scratch import materialize, succession

log = logging.getLogger(__name__)

# Convergence threshold: the maximum residual in a driver's wins, per duel.
TOLERANCE = 1e-3

MAX_STEPS = 1000

# Number of recent iterations combined by Anderson acceleration.
_HISTORY_SIZE = 6

# The join key is salted for drivers with more starts than this.
_STARTS_PER_SALT = 10_000
_SALTED_DRIVER_KEYS = ["driver_id", "salt"]

# Maximum finishers for a race to be processed in one task, and target starts per bucket of races.
_ORDINARY_FIELD = 10_000
_STARTS_PER_BUCKET = 250_000


def fit_h2h_strengths(finishers: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Return ``n_duels``, ``n_wins`` and ``strength`` for each driver with at least one duel."""
    finishers = materialize(finishers.select("sked_id", "driver_id", "finish_pos"))
    pos_counts = cumulative_value_counts(
        finishers, ["sked_id"], "finish_pos", {"n": F.count("*")}
    )
    n_opponents = F.col("n_total") - F.col("n")
    wins = n_opponents - F.col("n_before")
    starts = join_on(
        finishers,
        pos_counts.filter(n_opponents > 0),
        ["sked_id", "finish_pos"],
        "inner",
    )
    starts = materialize(starts.withColumn("share", (wins + 1) / (n_opponents + 2)))
    drivers = materialize(
        starts.groupBy("driver_id").agg(
            F.sum(n_opponents).alias("n_duels"),
            F.sum(wins).alias("n_wins"),
            F.count_if(F.col("n") == 1).alias("n_untied"),
            F.ceil(F.count("*") / _STARTS_PER_SALT).alias("n_salts"),
            F.when(F.count("*") == 1, F.min("sked_id")).alias("only_race"),
            F.avg("share").alias("usual_share"),
        )
    )
    is_small_race = F.col("n_total") <= _ORDINARY_FIELD
    buckets = _bucket_races(starts.filter(is_small_race)).persist()
    starts = materialize(
        look_up(starts, drivers.drop("n_duels", "n_wins", "n_untied"), ["driver_id"])
    )
    field_members = _build_field_members(starts.filter(~is_small_race)).persist()
    try:
        fitted = _solve_strengths(
            _with_initial_strengths(drivers, starts), buckets, field_members, tolerance
        )
    finally:
        buckets.unpersist()
        field_members.unpersist()
    return fitted.select("driver_id", "n_duels", "n_wins", "strength")


def _bucket_races(starts: DataFrame) -> DataFrame:
    """Assign whole races to buckets, once for all iterations. Any assignment gives the same sums."""
    cores = starts.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(4 * cores, starts.count() // _STARTS_PER_BUCKET)
    races = starts.select("sked_id", "driver_id", "finish_pos")
    races = races.repartitionByRange(n_buckets, "sked_id")
    bucketed = materialize(races.withColumn("lot", F.spark_partition_id()))
    return bucketed.repartition(shuffle_partitions(starts.sparkSession), "lot")


def _compute_wins_by_bucket(
    lots: DataFrame,
    bucket_drivers: DataFrame,
    drivers: DataFrame,
    grid: tuple[float, bool],
) -> DataFrame:
    """Apply ``compute_bucket_wins`` to each bucket in ``lots``.

    ``bucket_drivers`` has one row per (bucket, driver) pair.
    """
    bucket_strengths = bucket_drivers.join(
        drivers.select("driver_id", "strength"), "driver_id"
    )
    return (
        lots.groupBy("lot")
        .cogroup(bucket_strengths.groupBy("lot"))
        .applyInArrow(
            lambda starts, strengths: compute_bucket_wins(starts, strengths, *grid),
            f"driver_id {dict(lots.dtypes)['driver_id']}, expected_wins double, variance double",
        )
    )


def _build_field_members(starts: DataFrame) -> DataFrame:
    """Build the field membership table, pre-partitioned for each iteration's join with strengths.

    A driver's opponents are the race's full field minus the field of drivers tied with them.
    """
    salted = starts.withColumn("salt", F.pmod(F.xxhash64("sked_id"), "n_salts"))
    full_field = salted.select(
        *_SALTED_DRIVER_KEYS, "sked_id", F.lit(False), F.lit(0.0)
    )
    tied = salted.filter(F.col("n") > 1).select(
        *_SALTED_DRIVER_KEYS, "sked_id", F.lit(True), "finish_pos"
    )
    members = full_field.union(tied).toDF(*_SALTED_DRIVER_KEYS, *duels.FIELD_KEYS)
    n_partitions = shuffle_partitions(starts.sparkSession)
    return members.repartition(n_partitions, *_SALTED_DRIVER_KEYS).sortWithinPartitions(
        *_SALTED_DRIVER_KEYS
    )


def _log_odds(share: str) -> Column:
    return F.log(F.col(share) / (1 - F.col(share)))


def _with_initial_strengths(drivers: DataFrame, starts: DataFrame) -> DataFrame:
    """Initialise strengths to win log-odds, spreading single-race drivers around a race's regulars.

    No other result contradicts the order of single-race drivers, so n of them diverge until the L2
    penalty bounds them, at a parabolic density of radius (n * pi**2 / 4) ** (1 / 3). The solver
    would converge to this slowly, since each driver can only move away from their neighbours.
    """

    def estimate_strength(share: str) -> Column:
        quantile = 2 * F.sin(F.asin(2 * F.col(share) - 1) / 3)
        spread = F.cbrt(F.col("n_one_offs") * np.pi**2 / 4) * quantile
        return F.when(F.abs(spread) > F.abs(_log_odds(share)), spread).otherwise(
            _log_odds(share)
        )

    is_regular = F.isnull("only_race")
    base_strength = _log_odds("usual_share")
    race_stats = starts.groupBy("sked_id").agg(
        F.count("only_race").alias("n_one_offs"),
        F.avg(F.when(is_regular, F.col("share"))).alias("regulars_share"),
        F.avg(F.when(is_regular, base_strength)).alias("regulars_strength"),
    )
    offset = F.zeroifnull(
        F.col("regulars_strength") - estimate_strength("regulars_share")
    )
    initial_strength = F.when(is_regular, base_strength).otherwise(
        estimate_strength("usual_share") + offset
    )
    joined = look_up(
        drivers, race_stats.withColumnRenamed("sked_id", "only_race"), ["only_race"]
    )
    output_cols = ("driver_id", "n_duels", "n_wins", "n_untied", "n_salts")
    return materialize(joined.select(*output_cols, initial_strength.alias("strength")))


def _solve_strengths(
    drivers: DataFrame, lots: DataFrame, field_members: DataFrame, tolerance: float
) -> DataFrame:
    """Apply simultaneous Newton updates to all drivers until convergence.

    When Anderson acceleration stalls, reset its history and halve the step size.
    """
    grid_error = tolerance / 5
    empty_array = F.array().cast("array<double>")
    drivers = drivers.withColumns({"errors": empty_array, "targets": empty_array})
    spread = drivers.agg(F.max("strength") - F.min("strength")).first()[0] or 0.0
    n_history = 0
    damping = 1.0
    best_error = np.inf
    n_stalled = 0
    bucket_drivers = materialize(lots.select("lot", "driver_id").distinct())
    has_large_races = field_members.count() > 0
    sums = [F.sum(name).alias(name) for name in ("expected_wins", "variance")]
    with succession(drivers.sparkSession) as checkpoint:
        for _ in range(MAX_STEPS):
            salts = F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1)).alias("salt")
            members = field_members.join(
                drivers.select("driver_id", salts, "strength"), _SALTED_DRIVER_KEYS
            )
            wins = _compute_wins_by_bucket(
                lots, bucket_drivers, drivers, duels.choose_grid(spread, grid_error)
            )
            if has_large_races:
                wins = wins.union(
                    duels.expected_wins(members.persist(), spread, grid_error)
                )
            expected = drivers.join(wins.groupBy("driver_id").agg(*sums), "driver_id")
            drivers = checkpoint(
                _with_newton_step(
                    expected, n_history, damping, (tolerance - grid_error) / 2
                )
            )
            members.unpersist()
            error, spread, weights = _compute_iteration_stats(
                drivers, n_history + 1, tolerance
            )
            log.info("largest imbalance per duel: %.5f", error)
            if error <= tolerance - grid_error:
                return materialize(drivers)
            best_error, n_stalled = (
                (error, 0) if error < best_error else (best_error, n_stalled + 1)
            )
            n_history = min(n_history + 1, _HISTORY_SIZE - 1)
            if n_stalled == 2 * _HISTORY_SIZE:
                weights, n_history, damping, best_error, n_stalled = (
                    [1.0],
                    0,
                    damping / 2,
                    np.inf,
                    0,
                )
            next_strength = sum(
                F.col("targets")[i] * weight for i, weight in enumerate(weights)
            )
            drivers = drivers.withColumn("strength", next_strength)
    raise RaceformError(f"the strengths did not settle within {MAX_STEPS} steps")


def _with_newton_step(
    drivers: DataFrame, n_history: int, damping: float, slack: float
) -> DataFrame:
    """Prepend each driver's error and Newton target to their last ``n_history`` entries.

    Residuals of up to ``slack`` per duel are ignored. Drivers in the tails of a large field would
    need large updates to remove them, repeatedly pushing their opponents out of tolerance.
    """
    # Remove the self-comparison (win probability 1/2) included for each untied finish.
    expected_wins = F.col("expected_wins") - F.col("n_untied") / 2
    variance = F.greatest(F.col("variance") - F.col("n_untied") / 4, F.lit(0))
    residual = F.col("n_wins") - expected_wins - F.col("strength")
    max_step = 1 + F.abs("strength") / 2
    excess = F.greatest(F.abs(residual) - slack * (F.col("n_duels") + 1), F.lit(0))
    step = F.signum(residual) * F.least(max_step, excess / (variance + 1))
    latest = {
        "errors": residual / (F.col("n_duels") + 1),
        "targets": F.col("strength") + damping * step,
    }
    history = {
        c: F.array_prepend(F.slice(c, 1, n_history), value)
        for c, value in latest.items()
    }
    return drivers.withColumns(history).drop("expected_wins", "variance")


def _compute_iteration_stats(
    drivers: DataFrame, n_steps: int, tolerance: float
) -> tuple[float, float, list[float]]:
    """Return the maximum error, the range of strengths and the Anderson mixing weights.

    Drivers are weighted by their current error so that the converged majority does not dominate.
    """
    errors = F.col("errors")
    abs_error = F.abs(errors[0])
    index_pairs = list(combinations_with_replacement(range(n_steps), 2))
    sums = [
        F.sum((abs_error + tolerance) * errors[i] * errors[j]) for i, j in index_pairs
    ]
    spread_expr = F.max("strength") - F.min("strength")
    max_error, spread, *products = drivers.agg(
        F.max(abs_error), spread_expr, *sums
    ).first()
    if not max_error:
        return 0.0, 0.0, [1.0]
    gram = np.zeros((n_steps, n_steps))
    for (i, j), value in zip(index_pairs, products):
        gram[i, j] = gram[j, i] = value
    weights = np.linalg.solve(
        gram + 1e-10 * np.trace(gram) * np.eye(n_steps), np.ones(n_steps)
    )
    return max_error, spread, (weights / weights.sum()).tolist()
