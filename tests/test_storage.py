from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from raceform.errors import RaceformError
from raceform.jobs import features
from raceform.sources import scratch
from raceform.sources.files import Location
from raceform.sources.snapshots import read_snapshot, write_parquet
from raceform.sources.warehouse import Warehouse, read_table
from tests.support import values, write_inputs

EARLY = datetime(2023, 12, 31, 23, 59, tzinfo=UTC)
LATE = datetime(2024, 1, 1, tzinfo=UTC)


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    table_dir = Location(spark, tmp_path / "a table")
    write_parquet(spark.range(3), table_dir)
    failing_df = spark.range(9).filter(
        F.assert_true(F.col("id") < 8, "stopped").isNull()
    )
    with pytest.raises(Exception, match="stopped"):
        write_parquet(failing_df, table_dir)
    assert read_snapshot(table_dir).count() == 3
    assert (
        write_parquet(read_snapshot(table_dir).union(spark.range(1)), table_dir).count()
        == 4
    )


def test_csv_columns_are_resolved_by_name_and_row_ids_follow_file_order(
    spark, tmp_path
):
    (tmp_path / "race_results.csv").write_text(
        "Finish,CarNumber,Driver,year,sked_id,my.note\r\n"
        '3.0,05,Ann Lee,2024.0,202401,"a, ""b"""\r\n'
        "NaN,,Ann Lee,2024,202401,\r\n"
    )
    df = Warehouse(spark, str(tmp_path)).given("race_results")
    columns = ("row_id", "series_id", "season", "driver_id", "car_number", "finish_pos")
    assert values(df, *columns, "`my.note`") == [
        (1, 1, 2024, "ann_lee", "05", 3.0, 'a, "b"'),
        (2, 1, 2024, "ann_lee", None, None, None),
    ]


@pytest.mark.parametrize("form", ["csv", "parquet"])
def test_row_positions_are_stable_when_parallelism_changes(
    spark, tmp_path, configure, form
):
    path = Location(spark, tmp_path / f"numbers.{form}")
    spark.range(1, 2001, numPartitions=12).write.save(path.uri, form, header=True)
    configure("spark.sql.leafNodeDefaultParallelism", "2")
    df = read_table(path, position="place")
    configure("spark.sql.leafNodeDefaultParallelism", "12")
    assert values(df, "place", "id") == [(n, n) for n in range(1, 2001)]


def test_numeric_strings_with_type_suffix_parse_as_null(spark, tmp_path):
    (tmp_path / "race_results.csv").write_text("Finish\n5d\n1f\nInfinity\n 3 \n1e1\n")
    df = Warehouse(spark, str(tmp_path)).given("race_results")
    assert values(df, "row_id", "finish_pos") == list(
        enumerate([None, None, None, 3.0, 10.0], 1)
    )


def test_corrected_csv_result_is_deduplicated_to_one_feature_row(spark, tmp_path):
    (tmp_path / "season.csv").write_text(
        "sked_id,year,season_race_num,race_date,Driver,Finish\n"
        "1,2024,1,2024-03-01,Ann,30\n2,2024,2,2024-03-08,Ann,5\n1,2024,1,2024-03-01,Ann,3\n"
    )
    features_df = features.featurize(spark, str(tmp_path), table="season")
    assert values(features_df, "target_finish", "drv_finish_mean_5") == [
        (3.0, None),
        (5.0, 3.0),
    ]


@pytest.mark.parametrize("content", [None, "", "sked_id,driver\n"])
def test_missing_and_empty_files_load_as_empty_tables(spark, tmp_path, content):
    if content is not None:
        (tmp_path / "race_entries.csv").write_text(content)
    assert read_table(Location(spark, tmp_path / "race_entries.csv")).count() == 0
    assert (
        values(Warehouse(spark, str(tmp_path)).given("race_entries"), "row_id", "team")
        == []
    )


def test_missing_input_directory_raises(spark, tmp_path):
    with pytest.raises(RaceformError, match="no input folder"):
        Warehouse(spark, str(tmp_path / "absent"))


@pytest.fixture
def two_loads(tmp_path):
    """The second load moves race 2 to another season and reloads race 1 with a lower row_id."""
    rows = [
        (5, 1, 2021, EARLY),
        (6, 2, 2022, EARLY),
        (4, 1, 2021, LATE),
        (7, 2, 2023, LATE),
    ]
    results = [
        dict(zip(("row_id", "sked_id", "season", "loaded_at"), row)) for row in rows
    ]
    return write_inputs(tmp_path / "in", race_results=results)


def test_stored_features_are_globally_sorted_across_files(
    spark, messy_dir, out_dir, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    files = sorted(features.featurize_prequal(spark, messy_dir, out_dir).inputFiles())
    sort_cols = ("race_date", "season", "season_race_num", "driver_id")
    parts = [spark.read.parquet(file).select(*sort_cols).collect() for file in files]
    rows = [tuple(row) for part in parts for row in part]
    assert len(files) > 1
    assert rows == values(spark.read.parquet(*files), *sort_cols)


def test_intermediate_tables_are_written_to_checkpoint_directory(spark):
    [file] = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        files = scratch.materialize(outer_df).inputFiles()
    assert not any(Location(spark, file).exists() for file in files)
    assert outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RaceformError, match="spark.checkpoint.dir"):
        scratch.checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_iterative_and_multistep_materialization_keep_only_final_result(spark):
    def files_exist(df):
        return all(Location(spark, file).exists() for file in df.inputFiles())

    with scratch.succession(spark) as checkpoint:
        first = checkpoint(spark.range(3))
        second = checkpoint(first.union(first))
        assert not files_exist(first)
        result = scratch.materialize_steps(spark, lambda: scratch.materialize(second))
    assert not files_exist(second) and result.count() == 6


def test_user_supplied_directory_cannot_be_deleted(spark, tmp_path):
    user_dir = Location(spark, tmp_path)
    user_dir.make_folder()
    with pytest.raises(PermissionError):
        user_dir.remove_own()
