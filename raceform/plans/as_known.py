"""Point-in-time driver form as of race morning, excluding later loads and corrections.

Each stored version of a result has a validity interval, which starts once it has been loaded and
its race has been run, and ends when a correction is loaded. Form on a given day is computed from
the most recent races among the versions valid that morning.

Joining every as-of date to all of a driver's earlier versions would be quadratic, so an interval
is also closed once newer races are guaranteed to fill the rolling window. Versions with the same
interval are first pruned to the most recent few, which bounds the work per driver by the number
of calendar days rather than by row count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raceform.functions.dates import utc_date
from raceform.operators.joins import join_on, look_up
from raceform.operators.keyed import ascending, descending, keep_last, top_n_per_key
from raceform.operators.sieve import resolve_duplicates
from raceform.plans.features import HISTORY_ORDER, with_parsed_dates
from raceform.plans.versions import filter_identified_drivers, deduplicate_stored
from raceform.schemas import RESULT_KEY
from raceform.sources.scratch import materialize

# Bin size in days for turning the range join of intervals and as-of dates into an equi-join.
_PERIOD_DAYS = 64


def point_in_time_form(results: DataFrame, span: int = 10) -> DataFrame:
    """Compute form per race and driver using only the rows loaded before race day."""
    dated_results = with_parsed_dates(filter_identified_drivers(results)).filter(
        F.col("race_date").isNotNull()
    )
    as_of_date = F.unix_date("race_date").alias("morning")
    starts = materialize(
        deduplicate_stored(dated_results).select(*RESULT_KEY, "race_date", as_of_date)
    )
    as_of_dates = starts.select("driver_id", "morning").distinct()
    # Fetch one extra race, since an earlier version of the current race may be among the most recent.
    recent_races = _recent_races_as_of(
        _with_validity_intervals(dated_results), as_of_dates, span + 1
    )

    other_races = F.filter("races", lambda race: race.sked_id != F.col("sked_id"))
    finishes = F.coalesce(F.slice(other_races, 1, span).finish_pos, F.array())
    non_null_finishes = F.array_compact("finishes")
    n_top10 = F.size(F.filter("finishes", lambda finish: finish <= 10))
    finish_sum = F.aggregate(
        non_null_finishes, F.lit(0.0), lambda acc, finish: acc + finish
    )
    return (
        look_up(starts, recent_races, ["driver_id", "morning"])
        .withColumn("finishes", finishes)
        .select(
            *RESULT_KEY,
            "race_date",
            F.size("finishes").alias("n_known"),
            F.try_divide(finish_sum, F.size(non_null_finishes)).alias(
                f"known_finish_mean_{span}"
            ),
            F.try_divide(n_top10, F.size("finishes")).alias(f"known_top10_rate_{span}"),
        )
    )


def _daily_versions(loaded: DataFrame) -> DataFrame:
    """Keep each result's latest version per day, valid ``until`` a correction becomes visible."""
    latest_per_day = keep_last(loaded, [*RESULT_KEY, "visible"], ["row_id"])
    corrections_window = (
        Window.partitionBy(*RESULT_KEY)
        .orderBy(F.desc("row_id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return latest_per_day.withColumn("until", F.min("visible").over(corrections_window))


def _with_validity_intervals(results: DataFrame) -> DataFrame:
    """Return each version with its validity interval, from ``since`` to ``until`` (exclusive)."""
    loaded = results.withColumn("visible", F.unix_date(utc_date("loaded_at")) + 1).drop(
        "until"
    )
    return (
        resolve_duplicates(loaded, [RESULT_KEY], _daily_versions)
        .select(
            "driver_id",
            *HISTORY_ORDER,
            "finish_pos",
            F.greatest("visible", F.unix_date("race_date") + 1).alias("since"),
            "until",
        )
        .filter(F.col("until").isNull() | (F.col("since") < F.col("until")))
    )


def _expire_old_versions(versions: DataFrame, n_races: int) -> DataFrame:
    """Close each open interval on a day by which ``n_races`` newer open intervals have started."""
    interval_keys = ["driver_id", "since", "until"]
    candidates = top_n_per_key(
        versions, interval_keys, descending(HISTORY_ORDER), n_races, "_n"
    ).drop("_n")
    # Look ahead twice as far as needed so that a few late-arriving results do not delay expiry.
    lookahead_window = (
        Window.partitionBy("driver_id", "until")
        .orderBy(*ascending(HISTORY_ORDER))
        .rowsBetween(1, 2 * n_races)
    )
    expiry_day = F.get(
        F.sort_array(F.collect_list("since").over(lookahead_window)), n_races - 1
    )
    return candidates.withColumn("until", F.coalesce("until", expiry_day))


def _recent_races_as_of(
    versions: DataFrame, as_of_dates: DataFrame, n_races: int
) -> DataFrame:
    """Return the latest ``n_races`` known races per driver and as-of date, newest first."""

    def to_period(day_column: str) -> Column:
        return F.floor(F.col(day_column) / _PERIOD_DAYS)

    max_as_of_dates = as_of_dates.groupBy("driver_id").agg(
        F.max("morning").alias("final")
    )
    # Hint both joins, or Spark underestimates the intervals' size, broadcasts them and loses parallelism.
    intervals = (
        _expire_old_versions(versions, n_races)
        .join(max_as_of_dates.hint("merge"), "driver_id")
        .withColumn("last", F.least(F.col("until") - 1, "final"))
        .filter(F.col("since") <= F.col("last"))
        .withColumn(
            "period", F.explode(F.sequence(to_period("since"), to_period("last")))
        )
    )
    as_of_dates = as_of_dates.withColumn("period", to_period("morning")).hint("merge")
    valid_versions = join_on(
        intervals, as_of_dates, ["driver_id", "period"], "inner"
    ).filter(F.col("morning").between(F.col("since"), F.col("last")))
    newest_first = descending(HISTORY_ORDER)
    recent_races = top_n_per_key(
        valid_versions, ["driver_id", "morning"], newest_first, n_races, "age"
    )
    return recent_races.groupBy("driver_id", "morning").agg(
        F.sort_array(F.collect_list(F.struct("age", "sked_id", "finish_pos"))).alias(
            "races"
        )
    )
