"""Season standings, and outcome rates by start position, track and weather."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raceform.functions.racing import start_bucket
from raceform.operators.joins import look_up
from raceform.operators.statistics import with_rank
from raceform.plans.enrichment import with_track_class
from raceform.plans.features import with_finish_targets
from raceform.plans.versions import filter_identified_drivers, latest
from raceform.sources.scratch import materialize


def season_standings(results: DataFrame) -> DataFrame:
    """Aggregate driver totals per series and season and rank by points. Ties share a rank."""
    season_keys = ["series_id", "season"]
    totals = (
        with_finish_targets(latest(filter_identified_drivers(results)))
        .fillna(0.0, ["pts", "led"])
        .groupBy(*season_keys, "driver_id")
        .agg(
            F.count("*").alias("n_races"),
            F.sum("pts").alias("total_pts"),
            F.sum("led").alias("laps_led"),
            F.sum("target_win").alias("n_wins"),
            F.sum("target_top5").alias("n_top5"),
            F.sum("target_top10").alias("n_top10"),
            F.sum("target_dnf").alias("n_dnf"),
            F.avg("target_finish").alias("mean_finish"),
        )
    )
    ranked = with_rank(
        materialize(totals), season_keys, -F.col("total_pts"), "standing"
    )
    return ranked.withColumn("standing", F.col("standing").cast("int"))


def start_bucket_outcomes(
    results: DataFrame, track_facts: DataFrame, weather: DataFrame
) -> DataFrame:
    """Compute outcome rates by start bucket, track class and rain, labelling subtotals 'all'."""
    precip_flag = F.col("wx_precip_flag")
    rain_by_race = latest(weather, ["sked_id"]).select(
        "sked_id",
        F.when(precip_flag == 1, "wet").when(precip_flag == 0, "dry").alias("rain"),
    )
    classified_results = with_finish_targets(latest(results)).filter(
        F.col("target_finish").isNotNull()
    )
    enriched = (
        look_up(
            with_track_class(classified_results, track_facts), rain_by_race, ["sked_id"]
        )
        .withColumn("start_bucket", start_bucket(F.col("start_pos")))
        .fillna("unknown", ["start_bucket", "rain"])
    )
    dimensions = ["start_bucket", "track_class", "rain"]
    metric_targets = {
        "mean_finish": "target_finish",
        "win_rate": "target_win",
        "top10_rate": "target_top10",
        "dnf_rate": "target_dnf",
    }
    # Pre-aggregate at the finest grain, since the cube expands each input row eightfold.
    preaggregated = enriched.groupBy(*dimensions).agg(
        F.count("*").alias("n"),
        *[F.sum(target).alias(target) for target in metric_targets.values()],
    )
    return (
        preaggregated.cube(*dimensions)
        .agg(
            F.sum("n").alias("n_rows"),
            *[
                (F.sum(target) / F.sum("n")).alias(name)
                for name, target in metric_targets.items()
            ],
        )
        .fillna("all", dimensions)
    )
