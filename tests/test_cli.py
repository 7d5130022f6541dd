import re
from datetime import date

from raceform import cli


def test_options_are_derived_from_job_signatures():
    parse = cli.build_parser().parse_args
    refresh_args = parse(
        "full_refresh --data d --mode postqual --with-h2h --last-season 2024".split()
    )
    assert (refresh_args.mode, refresh_args.with_h2h, refresh_args.last_season) == (
        "postqual",
        True,
        2024,
    )
    publish_args = parse(
        "publish_season_tables --data d --second-load 2024-05-01".split()
    )
    assert publish_args.second_load == date(2024, 5, 1)
    assert all(name in cli.build_parser().format_help() for name in cli.discover_jobs())


def test_job_prints_and_saves_result(spark, tiny_dir, out_dir, capsys):
    argv = [
        "latest_race_cards",
        "--data",
        tiny_dir,
        "--series-id",
        "2",
        "--save",
        out_dir,
    ]
    assert cli.main(argv) == 0
    assert "form_rank" in capsys.readouterr().out
    assert {row.series_id for row in spark.read.parquet(out_dir).collect()} == {2}


def test_failed_quality_gate_exits_with_error_message(spark, tiny_dir, capsys):
    assert cli.main(["quality_gate", "--data", tiny_dir]) == 1
    assert "duplicate_keys" in capsys.readouterr().err
