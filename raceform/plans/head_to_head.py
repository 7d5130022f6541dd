"""Head-to-head driver comparisons: training pairs, matchup lookups by name, and win-loss records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raceform.functions.racing import dnf_flag, flag, has_known_team
from raceform.operators import pairs
from raceform.operators.joins import look_up
from raceform.operators.keyed import keep_first
from raceform.operators.sieve import prefilter_by_keys
from raceform.operators.statistics import concordance
from raceform.plans.versions import filter_identified_drivers, latest
from raceform.schemas import RACE_SLOT
from raceform.sources.scratch import materialize

PAIRS_PER_RACE = 50
SEED = 42

PAIR_CONTEXT = ("season", "season_race_num", "race_date", "track_type")
SHARED_FLAGS = {"same_team_flag": "team", "same_make_flag": "make"}


def pair_ids() -> list[Column]:
    return [
        F.col("a.driver_id").alias("driver_a_id"),
        F.col("b.driver_id").alias("driver_b_id"),
    ]


def pair_labels(*, unknown_as_null: bool = False) -> list[Column]:
    """Label whether A beat B, and by how many places. A tie or unknown finish is not a win."""
    a = F.col("a.target_finish")
    b = F.col("b.target_finish")
    a_beats_b = (a < b).cast("int") if unknown_as_null else flag(a < b)
    return [a_beats_b.alias("target_a_beats_b"), (b - a).alias("target_finish_diff")]


def pair_features(feature_columns: Sequence[str]) -> list[Column]:
    """Return the same-team and same-make flags and the form differences (A minus B)."""
    a, b = F.col("a"), F.col("b")
    shared_flags = [
        flag(a[column] == b[column]).alias(name)
        for name, column in SHARED_FLAGS.items()
    ]
    return [
        *shared_flags,
        *[(a[name] - b[name]).alias(f"diff_{name}") for name in feature_columns],
    ]


def form_columns(features: DataFrame) -> list[str]:
    return [name for name in features.columns if name.startswith("drv_")]


def _side_columns(features: DataFrame) -> list[str]:
    """List the feature table columns required for each driver in a pair."""
    return ["driver_id", "team", "make", "target_finish", *form_columns(features)]


def filter_h2h_eligible(features: DataFrame, include_dnfs: bool = False) -> DataFrame:
    """Exclude DNFs by default, since their finishing positions reflect luck rather than pace."""
    return (
        features
        if include_dnfs
        else features.filter(~F.col("target_dnf").eqNullSafe(1))
    )


def build_h2h(
    features: DataFrame,
    pairs_per_race: int = PAIRS_PER_RACE,
    include_dnfs: bool = False,
    *,
    seed: int = SEED,
    unknown_as_null: bool = False,
    described: bool = True,
) -> DataFrame:
    """Sample each race's driver pairs uniformly, with labels and every ``drv_`` difference.

    ``described=False`` omits the race context and driver names, which are not model inputs.
    """
    context_columns = [
        *PAIR_CONTEXT,
        *(["track_id"] if "track_id" in features.columns else []),
    ]
    name_columns = [F.col(f"{side}.driver").alias(f"driver_{side}") for side in "ab"]
    passthrough_columns = [*context_columns, "driver"]
    if not described:
        context_columns = name_columns = passthrough_columns = []
    # If the team or make column is missing, all drivers are treated as sharing the same value.
    missing_columns = {"track_type", *SHARED_FLAGS.values()} - set(features.columns)
    features = features.select(
        "*", *[F.lit("unknown").alias(name) for name in missing_columns]
    )
    eligible = filter_h2h_eligible(features, include_dnfs)
    drivers = materialize(
        eligible.select("sked_id", *passthrough_columns, *_side_columns(features))
    )
    return pairs.sample_pairs(
        drivers, ["sked_id"], "driver_id", pairs_per_race, seed
    ).select(
        "sked_id",
        "pair_no",
        F.col("group_size").alias("n_eligible"),
        *[f"a.{name}" for name in context_columns],
        *pair_ids(),
        *name_columns,
        *pair_labels(unknown_as_null=unknown_as_null),
        *pair_features(form_columns(features)),
    )


def build_all_h2h_pairs(features: DataFrame, *, both_ways: bool = False) -> DataFrame:
    """Build every pair of drivers in each race, with labels and form differences."""
    drivers = materialize(features.select("sked_id", *_side_columns(features)))
    return pairs.every_pair(
        drivers, ["sked_id"], "driver_id", both_ways=both_ways
    ).select(
        "sked_id", *pair_ids(), *pair_labels(), *pair_features(form_columns(features))
    )


def build_name_index(features: DataFrame) -> DataFrame:
    """Build a lookup table from race slot and lowercase name to one driver's ``side`` struct."""
    normalized = features.withColumn("name", F.lower("driver")).dropna(
        subset=[*RACE_SLOT, "name"]
    )
    deduplicated = keep_first(
        normalized, [*RACE_SLOT, "name"], ["race_date", "driver_id", "sked_id"]
    )
    return deduplicated.select(
        *RACE_SLOT, "name", F.struct(*_side_columns(features)).alias("side")
    )


def _requested_names(requests: DataFrame) -> DataFrame:
    names = F.explode(F.array(F.lower("driver_a"), F.lower("driver_b")))
    return requests.select(*RACE_SLOT, names.alias("name"))


def resolve_requests(requests: DataFrame, name_index: DataFrame) -> DataFrame:
    """Return one row per request, with ids and pair features if both drivers are ``found``."""
    matchups = requests.select(
        "request_id", *RACE_SLOT, "driver_a", "driver_b"
    ).distinct()
    name_index = prefilter_by_keys(name_index, _requested_names(requests))
    for side in ("a", "b"):
        keyed_matchups = matchups.withColumn("name", F.lower(f"driver_{side}"))
        matchups = look_up(
            keyed_matchups, name_index, [*RACE_SLOT, "name"]
        ).withColumnRenamed("side", side)
    both_found = F.col("a").isNotNull() & F.col("b").isNotNull()
    pair = F.struct(
        *pair_ids(), *pair_features(form_columns(name_index.select("side.*")))
    )
    return matchups.withColumns(
        {"found": both_found, "pair": F.when(both_found, pair)}
    ).select("request_id", *RACE_SLOT, "found", "pair.*")


def lookup_matchups(features: DataFrame, requests: DataFrame) -> DataFrame:
    """Resolve each request to model inputs, reporting a missing race or driver in ``outcome``."""
    projected = features.select(
        "sked_id", *RACE_SLOT, "race_date", "driver", *_side_columns(features)
    )
    features = materialize(projected)
    candidates = prefilter_by_keys(
        features.withColumn("name", F.lower("driver")), _requested_names(requests)
    )
    resolved = resolve_requests(requests, materialize(build_name_index(candidates)))
    pair_columns = resolved.drop("request_id", *RACE_SLOT, "found").columns
    races = (
        features.select(*RACE_SLOT, F.lit(True).alias("has_rows")).dropna().distinct()
    )
    outcome = (
        F.when(F.col("found"), "ok")
        .when(F.col("has_rows"), "no_driver")
        .otherwise("no_race")
    )
    return look_up(resolved, races, RACE_SLOT).select(
        "request_id", outcome.alias("outcome"), *pair_columns
    )


def select_finishers(results: DataFrame) -> DataFrame:
    """Return the latest results of identified drivers, excluding null finishes and DNFs."""
    return latest(filter_identified_drivers(results)).filter(
        F.col("finish_pos").isNotNull() & (dnf_flag() == 0)
    )


def form_accuracy(
    features: DataFrame, form_column: str = "drv_finish_mean_10"
) -> DataFrame:
    """Compute each race's pairwise accuracy: how often the finisher in better form placed ahead."""
    finishers = (
        filter_h2h_eligible(features)
        .select("sked_id", form_column, "target_finish")
        .dropna()
    )
    counts = concordance(
        materialize(finishers), ["sked_id"], form_column, "target_finish"
    )
    n_pairs = F.col("n_pairs")
    n_right = F.col("n_right")
    n_tied = F.col("n_tied")
    return counts.select(
        "sked_id",
        n_pairs,
        n_right,
        (n_pairs - n_right - n_tied).alias("n_wrong"),
        n_tied,
        ((n_right + n_tied / 2) / n_pairs).alias("accuracy"),
    )


def teammate_records(results: DataFrame) -> DataFrame:
    """Compute each team's head-to-head driver records over the races both teammates finished."""
    finishers = select_finishers(results).filter(has_known_team())
    finishers = materialize(
        finishers.select("sked_id", "team", "driver_id", "finish_pos")
    )
    a = F.col("a.finish_pos")
    b = F.col("b.finish_pos")
    return (
        pairs.every_pair(finishers, ["sked_id", "team"], "driver_id")
        .groupBy("team", *pair_ids())
        .agg(
            F.count("*").alias("n_meetings"),
            F.count_if(a < b).alias("n_a_ahead"),
            F.count_if(a > b).alias("n_b_ahead"),
            F.count_if(a == b).alias("n_ties"),
            F.avg(b - a).alias("mean_finish_diff"),
        )
    )
