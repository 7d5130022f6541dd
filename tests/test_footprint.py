"""Tests for the shuffle volume and disk usage of jobs."""

import time
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from raceform.jobs import screening
from raceform.jobs.features import featurize_postqual
from raceform.models import duels, strengths
from raceform.models.fields import compute_bucket_wins
from raceform.operators import sieve
from raceform.plans import as_known, features, head_to_head, master, versions
from raceform.schemas import CANONICAL_ORDER, SCHEMAS
from raceform.session import TASK_BYTES_SETTING, shuffle_partitions, run_concurrently
from raceform.sources.files import Location
from raceform.sources.formats import add_missing_columns
from raceform.sources.scratch import materialize, scratch_scope
from raceform.sources.warehouse import Warehouse
from raceform.streaming.results import stream_driver_form
from tests.brute_force import nulls_last
from tests.support import assert_same_rows, input_table, values, write_inputs


def shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return {
        name
        for name in disk_manager.getAllFiles().mkString("\n").split("\n")
        if "shuffle_" in name
    }


@pytest.mark.parametrize("is_output", [False, True])
def test_writing_table_cleans_up_shuffle_files(spark, tiny_dir, is_output):
    df = spark.range(100).groupBy(F.col("id").alias("key")).count()
    files_before = shuffle_files(spark)
    stored_df = (
        Warehouse(spark, tiny_dir).publish("counts", df)
        if is_output
        else materialize(df)
    )
    deadline = time.monotonic() + 3
    while shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffle_files(spark) - files_before
    assert stored_df.count() == 100


def test_scratch_scope_cleans_up_files_from_concurrent_steps(spark):
    with scratch_scope(spark):
        [files] = run_concurrently(
            spark, lambda: materialize(spark.range(5)).inputFiles()
        )
    assert files and not any(Location(spark, file).exists() for file in files)


def test_partition_count_scales_with_input_size(spark, tiny_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 8)
    n_bytes = Warehouse(session, tiny_dir).input_path("race_results").stamp()[1]
    assert shuffle_partitions(session) == 8
    session.conf.set(TASK_BYTES_SETTING, n_bytes // 500)
    results_df = Warehouse(session, tiny_dir).given("race_results")
    assert (
        shuffle_partitions(session) >= 500 and results_df.rdd.getNumPartitions() >= 500
    )


@pytest.fixture
def shuffled(configure, cut_small_groups, monkeypatch):
    """Provide a function that runs a plan and returns its rows and shuffle record count.

    The count includes shuffles in materialized intermediate steps.
    """
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "1k")
    configure("spark.sql.shuffle.partitions", "2")
    shuffle_counts = []
    original_write = DataFrameWriter.parquet

    def collect_with_metrics(df):
        rows = df.collect()
        nodes = [df._jdf.queryExecution().executedPlan()]
        for node in nodes:
            nodes.extend(
                node.children().apply(n) for n in range(node.children().size())
            )
            if node.nodeName() == "Exchange":
                shuffle_counts.append(
                    node.metrics().apply("shuffleRecordsWritten").value()
                )
        return rows

    def write_with_metrics(writer, path):
        collect_with_metrics(writer._df)
        original_write(writer, path)

    def run(build_df):
        shuffle_counts.clear()
        monkeypatch.setattr(DataFrameWriter, "parquet", write_with_metrics)
        return collect_with_metrics(build_df()), sum(shuffle_counts)

    return run


@pytest.fixture(scope="module")
def results(spark):
    """Build results for 100 races of 10 cars, followed by corrections to the first five rows."""
    n = F.col("row_id") % 1000
    name = F.format_string("d%d", n % 200)
    columns = {
        "sked_id": F.floor(n / 10),
        "series_id": F.lit(1).cast("long"),
        "season": F.lit(2024),
        "season_race_num": F.floor(n / 10).cast("int"),
        "race_date": F.lit("2024-05-01"),
        "finish_pos": F.col("row_id") % 7 + 1.0,
        **dict.fromkeys(["driver_id", "driver", "race_name", "race_name_raw"], name),
    }
    df = spark.range(1005, numPartitions=2).toDF("row_id").withColumns(columns)
    return materialize(add_missing_columns(df, SCHEMAS["race_results"]))


def test_deduplication_shuffles_only_rows_with_duplicate_keys(results, shuffled):
    null_id_df = results.filter("row_id = 9").withColumns(
        {"row_id": F.lit(1005), "driver_id": F.lit(None)}
    )
    deduped_df = versions.dedupe_two_keys(results.union(null_id_df), ["row_id"])
    rows, n_shuffled = shuffled(lambda: deduped_df)
    assert sorted(row.row_id for row in rows) == [*range(5, 9), *range(10, 1006)]
    assert n_shuffled < 50


def test_form_features_shuffle_each_result_about_once(results, shuffled):
    form_df = features.prequal_features(results)
    rows, n_shuffled = shuffled(lambda: form_df)
    assert len(rows) == 1000 and n_shuffled < 1050


def test_small_incremental_load_does_not_shuffle_stored_rows(results, shuffled):
    incoming_df = results.filter("row_id >= 990")
    stored_df = results.filter("row_id < 1000")
    rows, n_shuffled = shuffled(lambda: versions.newer_rows(incoming_df, stored_df))
    assert (
        sorted(row.row_id for row in rows) == list(range(1000, 1005))
        and n_shuffled < 100
    )


def test_anti_join_is_correct_with_saturated_bitmap(
    spark, cut_small_groups, monkeypatch
):
    monkeypatch.setattr(sieve, "_WORDS", 2)
    df = spark.range(300).select(F.nullif("id", F.lit(0)).alias("key"))
    excluded_df = spark.range(100).select(
        F.nullif("id", F.lit(0)).cast("int").alias("key")
    )
    assert values(sieve.anti_join_keys(df, excluded_df), "key") == list(range(100, 300))


def test_feature_refresh_shuffles_only_corrected_drivers(results, shuffled):
    stored_df = materialize(features.featurize(results.filter("row_id < 1000")))
    corrections_df = results.filter("row_id >= 1000")
    rows, n_shuffled = shuffled(
        lambda: features.feature_updates(stored_df, corrections_df)
    )
    assert [row.change_kind for row in rows] == ["update"] * 25 and n_shuffled < 500


def test_upcoming_entrants_does_not_shuffle_past_results(results, shuffled):
    history_df = results.filter("sked_id < 98")
    entries_df = results.filter("sked_id > 95")
    rows, n_shuffled = shuffled(
        lambda: features.upcoming_entrants(results, history_df, entries_df)
    )
    assert (
        sorted(row.row_id for row in rows) == list(range(980, 1000))
        and n_shuffled < 600
    )


@pytest.mark.parametrize("ordinary_field", [4, 256])
def test_strengths_converge_on_bucketed_and_grid_paths(
    spark, monkeypatch, ordinary_field
):
    monkeypatch.setattr(strengths, "_ORDINARY_FIELD", ordinary_field)
    if ordinary_field > 5:
        monkeypatch.setattr(strengths.duels, "expected_wins", None)
    races = [
        {"a": 1, "b": 2, "c": 2},
        {"c": 1, "a": 2},
        {"b": 1, "d": 1, "a": 3, "e": 4, "c": 5},
    ]
    starts = [
        (n, name, float(p)) for n, race in enumerate(races) for name, p in race.items()
    ]
    finishers_df = spark.createDataFrame(
        starts, "sked_id long, driver_id string, finish_pos double"
    )
    ratings = {
        row.driver_id: row
        for row in strengths.fit_h2h_strengths(finishers_df).collect()
    }
    assert len(ratings) == 5
    for name, rating in ratings.items():
        opponents = [
            other
            for race in races
            if name in race
            for other in race
            if race[other] != race[name]
        ]
        expected_wins = sum(
            1 / (1 + np.exp(ratings[other].strength - rating.strength))
            for other in opponents
        )
        assert abs(rating.n_wins - expected_wins - rating.strength) <= 1e-3 * (
            len(opponents) + 1
        )


@pytest.fixture(scope="module")
def question(spark):
    requests = [{"request_id": 1, "driver_a": "D11", "driver_b": "d12"}]
    return input_table(spark, "matchup_requests", requests * 200)


def test_resolve_requests_shuffles_only_requested_drivers(results, question, shuffled):
    index_df = materialize(
        head_to_head.build_name_index(features.with_finish_targets(results))
    )
    [matchup], n_shuffled = shuffled(
        lambda: head_to_head.resolve_requests(question, index_df)
    )
    assert (matchup.driver_a_id, matchup.driver_b_id) == (
        "d11",
        "d12",
    ) and n_shuffled < 50


def test_matchup_lookup_indexes_only_requested_drivers(results, question, shuffled):
    form_df = features.with_finish_targets(results)
    [matchup], n_shuffled = shuffled(
        lambda: head_to_head.lookup_matchups(form_df, question)
    )
    assert (matchup.outcome, matchup.driver_a_id) == ("ok", "d11") and n_shuffled < 300


@pytest.mark.parametrize("spread", [5, 500])
def test_bucket_expected_wins_match_spark_implementation(spark, spread):
    columns = {
        "sked_id": F.col("id") % 3,
        "finish_pos": F.col("id"),
        "strength": F.sin("id") * 2,
    }
    starts_df = (
        spark.range(20).withColumns(columns).withColumnRenamed("id", "driver_id")
    )
    members_df = starts_df.withColumns({"is_tie": F.lit(False), "place": F.lit(0.0)})
    actual = compute_bucket_wins(
        starts_df.toArrow(), starts_df.toArrow(), *duels.choose_grid(spread, 2e-4)
    )
    assert_same_rows(actual, duels.expected_wins(members_df, spread, 2e-4), 1e-12)


def test_validity_intervals_shuffle_only_corrected_results(results, shuffled):
    epoch_day = F.floor(F.col("row_id") / 1000) + 20_000
    loaded_df = results.withColumn("loaded_at", F.timestamp_seconds(epoch_day * 86_400))
    intervals_df = as_known._with_validity_intervals(
        features.with_parsed_dates(loaded_df)
    )
    rows, n_shuffled = shuffled(lambda: intervals_df)
    assert (
        len(rows) == 1005 and [row.until for row in rows if row.until] == [20_002] * 5
    )
    assert n_shuffled < 50


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written as Parquet during a test, keyed by path."""
    dfs_by_path = {}
    original_write = DataFrameWriter.parquet

    def capture_write(writer, path):
        dfs_by_path[path] = writer._df
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return dfs_by_path


def shuffled_columns(df):
    """Return the column names of each shuffle in the physical plan. AQE must be disabled."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes.extend(node.children().apply(n) for n in range(node.children().size()))
    return [
        set(node.schema().fieldNames())
        for node in nodes
        if node.nodeName() == "Exchange"
    ]


@pytest.fixture
def fixed_plans(configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "2")


@pytest.fixture(scope="module")
def season_dir(results, tmp_path_factory):
    """Write the ``results`` fixture as input tables, treating the last two races as upcoming."""
    records = [row.asDict() for row in results.drop("loaded_at").collect()]
    return write_inputs(
        tmp_path_factory.mktemp("season"),
        race_results=[record for record in records if record["sked_id"] < 98],
        race_entries=[record for record in records if record["sked_id"] >= 98],
        race_qualifying=[
            {**record, "qual_speed": 150.0 + record["row_id"] % 9} for record in records
        ],
        entry_requests=[{"sked_id": 100, "roster_csv": "Driver\nd1\nd2"}],
    )


@pytest.mark.parametrize("open_event", [0, None])
def test_joining_qualifying_and_race_facts_shuffles_results_once(
    results, fixed_plans, cut_small_groups, open_event
):
    sked_id = F.when(F.col("sked_id") > 20, open_event).otherwise(F.col("sked_id"))
    name = F.format_string("d%d", "row_id")
    skewed_df = results.withColumns(
        {"sked_id": sked_id, "driver_id": name, "driver": name}
    )
    qualifying_df = skewed_df.select(
        "row_id", "sked_id", "driver_id", F.col("finish_pos").alias("start_pos")
    )
    facts_df = skewed_df.select(
        "row_id", "sked_id", F.ifnull("sked_id", F.lit(-1)).alias("cautions")
    )
    master_df = master.build_master(
        skewed_df, skewed_df.limit(0), qualifying_df, facts_df
    )
    post_merge_shuffles = [
        columns for columns in shuffled_columns(master_df) if "row_id" not in columns
    ]
    assert len([columns for columns in post_merge_shuffles if "track" in columns]) == 1
    rows = master_df.collect()
    assert len(rows) == 1005 and all(row.start_pos == row.finish_pos for row in rows)
    assert all(
        row.cautions == (-1 if row.sked_id is None else row.sked_id) for row in rows
    )


def test_descriptive_columns_are_shuffled_only_for_final_sort(
    spark, messy_dir, out_dir, fixed_plans, written
):
    featurize_postqual(spark, messy_dir, out_dir)
    shuffles = [columns for df in written.values() for columns in shuffled_columns(df)]
    assert (
        len([columns for columns in shuffles if columns & {"source_url", "_offered"}])
        == 1
    )
    warehouse = Warehouse(spark, messy_dir, out_dir)
    input_dfs = map(
        warehouse.given, ("race_results", "race_entries", "race_qualifying")
    )
    assert_same_rows(
        warehouse.stored("features_postqual"), features.postqual_features(*input_dfs)
    )
    files = sorted(Path(out_dir).rglob("*.parquet"))
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert rows == sorted(rows, key=nulls_last(*CANONICAL_ORDER))


def test_compare_feature_modes_does_not_write_descriptive_columns(
    spark, season_dir, written
):
    assert (
        values(screening.compare_feature_modes(spark, season_dir), "n_train")
        == [784] * 3
    )
    assert not any(
        {"team", "make", "track_type"} & {*df.columns} for df in written.values()
    )
