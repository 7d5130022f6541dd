"""Race selection, season schedules, and date and track lookups from the calendar."""

from dataclasses import dataclass, replace
from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raceform.functions.dates import to_race_date
from raceform.functions.racing import DEFAULT_TRACK_TYPE, RACE_KEY_BASE, race_key
from raceform.operators.joins import join_on, look_up, fill_nulls
from raceform.schemas import DEFAULT_SERIES_ID, RACE_CONTEXT, RACE_KEYS, RACE_SLOT

RACES_PER_SEASON = 36


@dataclass(frozen=True)
class RaceFilter:
    """A filter on any combination of race keys. An empty filter matches all races."""

    sked_id: int | None = None
    series_id: int | None = None
    season: int | None = None
    season_race_num: int | None = None

    def __str__(self) -> str:
        return (
            ", ".join(f"{key}={value}" for key, value in self.given().items())
            or "any race"
        )

    def given(self) -> dict[str, int]:
        return {key: value for key, value in vars(self).items() if value is not None}

    def condition(self) -> Column:
        return reduce(
            and_, [F.col(k) == value for k, value in self.given().items()], F.lit(True)
        )


ALL_RACES = RaceFilter()


def select_race(df: DataFrame, race_filter: RaceFilter) -> DataFrame:
    """Filter to the matching races. Apply after computing form, which needs the full history."""
    return df.filter(race_filter.condition())


def filter_to_races(df: DataFrame, races: DataFrame) -> DataFrame:
    """Keep the rows whose ``sked_id`` occurs in ``races``."""
    return join_on(df, races.select("sked_id").distinct(), ["sked_id"], "left_semi")


def resolve_race_keys(calendar: DataFrame, race_filter: RaceFilter) -> DataFrame:
    """Return one race's keys. ``sked_id`` falls back to the calendar's, then to the race key."""
    if race_filter.season is None or race_filter.season_race_num is None:
        raise ValueError("a single race needs a season and a race number")
    if (
        not 0 < race_filter.season_race_num < RACE_KEY_BASE
        and race_filter.sked_id is None
    ):
        raise ValueError(f"race numbers from {RACE_KEY_BASE} up need a sked_id")
    slot = (
        replace(race_filter, series_id=DEFAULT_SERIES_ID)
        if race_filter.series_id is None
        else race_filter
    )
    season = F.lit(slot.season)
    race_num = F.lit(slot.season_race_num)
    sked_id = F.coalesce(
        F.lit(slot.sked_id), F.min("sked_id"), race_key(season, race_num)
    )
    return select_race(calendar, slot).agg(
        sked_id.alias("sked_id"),
        F.lit(slot.series_id).cast("long").alias("series_id"),
        season.alias("season"),
        race_num.alias("season_race_num"),
    )


def select_seasons(
    df: DataFrame, first_season: int | None, last_season: int | None
) -> DataFrame:
    """Filter to an inclusive range of seasons. A bound of None leaves that end open."""
    if first_season is not None:
        df = df.filter(F.col("season") >= first_season)
    return df if last_season is None else df.filter(F.col("season") <= last_season)


def with_race_context(
    df: DataFrame, table_type: Literal["results", "entries"], calendar: DataFrame
) -> DataFrame:
    """Add each race's date, track and name from the calendar, filling nulls with placeholders.

    The placeholder date is 1 January for results. Entries use the race number as the day of
    January, which is an invalid date from race 32 on and shows up in the quality report.
    """
    day = F.lit(1) if table_type == "results" else F.col("season_race_num")
    placeholder_date = F.format_string("%d-01-%02d", "season", day)
    placeholder_name = F.format_string("Race %d", "season_race_num")
    placeholders = {
        "race_date_text": placeholder_date,
        "race_date": placeholder_date,
        "track": F.format_string("Track %d", "season_race_num"),
        "race_name_raw": placeholder_name,
        "race_name": placeholder_name,
        "track_type": DEFAULT_TRACK_TYPE,
    }
    joined = df.join(calendar.select("sked_id", *RACE_CONTEXT), "sked_id", "left")
    return fill_nulls(joined, placeholders)


def with_calendar_dates(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Set ``race_date`` from the calendar where valid, keeping the original as ``stored_date``.

    ``date_repair`` is null for an unchanged row. Otherwise it classifies the stored date as
    'invalid', a January 'placeholder', or 'different'.
    """
    calendar_dates = calendar.select(
        "sked_id", to_race_date().alias("_listed")
    ).dropna()
    stored_date = to_race_date()
    repair_reason = (
        F.when(
            F.col("_listed").isNull() | (stored_date == F.col("_listed")), F.lit(None)
        )
        .when(stored_date.isNull(), "invalid")
        .when((F.month(stored_date) == 1) & (F.month("_listed") != 1), "placeholder")
        .otherwise("different")
    )
    date_columns = {
        "stored_date": F.col("race_date"),
        "race_date": F.coalesce(F.col("_listed").cast("string"), "race_date"),
        "date_repair": repair_reason,
    }
    return (
        look_up(df, calendar_dates, ["sked_id"])
        .withColumns(date_columns)
        .drop("_listed")
    )


def expected_races(
    known_races: DataFrame,
    first_season: int | None = None,
    last_season: int | None = None,
    races_per_season: int = RACES_PER_SEASON,
) -> DataFrame:
    """Generate every expected (series, season, race number) for the series in ``known_races``.

    Seasons default to each series' range in ``known_races``. An empty table is treated as the
    default series, and both ``first_season`` and ``last_season`` must then be given.
    """
    if races_per_season < 1:
        raise ValueError("a season has at least one race")
    seasons = known_races.select("series_id", "season")
    if known_races.isEmpty():
        seasons = seasons.union(
            known_races.sparkSession.range(1).select(
                F.lit(DEFAULT_SERIES_ID), F.lit(None)
            )
        )
    season_ranges = seasons.groupBy("series_id").agg(
        F.coalesce(F.lit(first_season), F.min("season")).alias("first"),
        F.coalesce(F.lit(last_season), F.max("season")).alias("last"),
    )
    return (
        season_ranges.filter(F.col("first") <= F.col("last"))
        .select("series_id", F.explode(F.sequence("first", "last")).alias("season"))
        .withColumn(
            "season_race_num", F.explode(F.sequence(F.lit(1), F.lit(races_per_season)))
        )
    )


def race_schedule(
    calendar: DataFrame,
    first_season: int | None = None,
    last_season: int | None = None,
    races_per_season: int = RACES_PER_SEASON,
) -> DataFrame:
    """Return ``expected_races`` with each race's key and, if it is in the calendar, ``sked_id``."""
    if not 0 < races_per_season < RACE_KEY_BASE:
        raise ValueError(f"race keys allow 1 to {RACE_KEY_BASE - 1} races per season")
    expected = expected_races(calendar, first_season, last_season, races_per_season)
    keyed_races = expected.withColumn(
        "race_key", race_key(F.col("season"), F.col("season_race_num"))
    )
    calendar_ids = calendar.groupBy(*RACE_SLOT).agg(F.min("sked_id").alias("sked_id"))
    return look_up(keyed_races, calendar_ids, RACE_SLOT)


def scheduled_races(
    calendar: DataFrame,
    first_season: int | None = None,
    last_season: int | None = None,
    races_per_season: int = RACES_PER_SEASON,
) -> DataFrame:
    """Return the seasons' race keys and dates, or an undated schedule if the calendar is empty."""
    if not calendar.isEmpty():
        return select_seasons(calendar, first_season, last_season).select(
            *RACE_KEYS, "race_date"
        )
    schedule = race_schedule(calendar, first_season, last_season, races_per_season)
    null_date = F.lit(None).cast("string").alias("race_date")
    return schedule.select(F.col("race_key").alias("sked_id"), *RACE_SLOT, null_date)
