"""Reporting jobs for driver and team form and results."""

from pyspark.sql import DataFrame, SparkSession

from raceform.plans import as_known, form, standings
from raceform.plans.calendar import ALL_RACES, RaceFilter
from raceform.sources.warehouse import Warehouse


def current_driver_form(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each driver's form going into their next race."""
    return form.current_form(
        Warehouse(spark, data_dir, out_dir).current("race_results")
    )


def latest_race_cards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    race: RaceFilter = ALL_RACES,
) -> DataFrame:
    """List drivers and their pre-race form for each series' latest race or a selected race."""
    return form.race_cards(
        Warehouse(spark, data_dir, out_dir).current("race_results"), race
    )


def form_rankings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    top: int = form.LIST_LENGTH,
) -> DataFrame:
    """Return the top drivers in each race, ranked by recent form alone."""
    return form.form_rankings(
        Warehouse(spark, data_dir, out_dir).current("race_results"), top
    )


def track_type_form(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each driver's form from earlier races on the same track type."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return form.track_type_form(
        warehouse.current("race_results"), warehouse.given("track_facts")
    )


def qualifying_pace_form(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each driver's recent qualifying pace as a gap to pole, comparable across tracks."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return form.qualifying_pace_form(
        *map(warehouse.current, ("race_results", "race_qualifying"))
    )


def team_form(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each team's form going into every race."""
    return form.team_form(Warehouse(spark, data_dir, out_dir).current("race_results"))


def form_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time driver form using only rows loaded by race morning."""
    return as_known.point_in_time_form(Warehouse(spark, data_dir).given("race_results"))


def leakage_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find feature rows that leak data from later races due to placeholder or invalid dates."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return form.leakage_audit(
        warehouse.current("race_results"), warehouse.given("race_calendar")
    )


def season_standings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute championship standings for each series and season."""
    return standings.season_standings(
        Warehouse(spark, data_dir, out_dir).current("race_results")
    )


def start_bucket_outcomes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize wins, top-10 finishes and DNFs by start bucket, track type and rain."""
    store = Warehouse(spark, data_dir, out_dir)
    return standings.start_bucket_outcomes(
        store.current("race_results"),
        store.given("track_facts"),
        store.given("weather_reports"),
    )
