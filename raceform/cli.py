"""CLI entry point: ``python -m raceform <job> --data <folder> [--out <folder>] [options]``.

Each job's options are generated from its keyword-only parameters, and its help from its docstring.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import date
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raceform.errors import RaceformError
from raceform.jobs import (
    dimensions,
    enrichment,
    entries,
    features,
    forecasts,
    form,
    head_to_head,
    ingest,
    master,
    quality,
    refresh,
    screening,
    storage,
    weekly,
)
from raceform.session import build_session
from raceform.sources.files import Location
from raceform.sources.formats import CSV_DIALECT
from raceform.sources.warehouse import read_table
from raceform.streaming import race_week, results

_JOB_MODULES = (
    refresh,
    weekly,
    ingest,
    dimensions,
    enrichment,
    entries,
    master,
    quality,
    storage,
    features,
    form,
    screening,
    forecasts,
    head_to_head,
    results,
    race_week,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public functions in the job modules whose parameters start with ``spark, data_dir``."""
    return {
        name: func
        for module in _JOB_MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and not name.startswith("_")
        and list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
    }


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    flag = "--" + param.name.replace("_", "-")
    param_type = param.annotation
    if is_dataclass(param_type):
        for field in inspect.signature(param_type).parameters.values():
            _add_option(parser, field)
    elif param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif get_origin(param_type) is Literal:
        parser.add_argument(flag, choices=get_args(param_type), default=param.default)
    elif param.default is param.empty:
        parser.add_argument(flag, type=param_type, required=True)
    elif param.default is None:
        parser.add_argument(flag, type=get_args(param_type)[0])
    else:
        convert = date.fromisoformat if param_type is date else param_type
        parser.add_argument(
            flag, type=convert, default=param.default, help="default: %(default)s"
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="raceform", description="Run one raceform job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--data", dest="data_dir", required=True, help="input folder"
        )
        for param in inspect.signature(job).parameters.values():
            if param.name == "out_dir":
                subparser.add_argument(
                    "--out", dest="out_dir", help="output folder to keep"
                )
            elif param.kind is param.KEYWORD_ONLY:
                _add_option(subparser, param)
        subparser.add_argument(
            "--show", type=int, default=40, help="rows of the result to print"
        )
        subparser.add_argument(
            "--save", help="a new .parquet or .csv folder for the whole result"
        )
    return parser


def _call_with_options(func: Callable[..., Any], options: Mapping[str, Any]) -> Any:
    """Call ``func`` with the options in its signature, building dataclass arguments recursively."""
    kwargs = {}
    for name, param in inspect.signature(func).parameters.items():
        hint = param.annotation
        kwargs[name] = (
            _call_with_options(hint, options) if is_dataclass(hint) else options[name]
        )
    return func(**kwargs)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame and read it back to avoid recomputing it for display."""
    if path.endswith(".csv"):
        json_cols = {
            c: F.to_json(c) for c, dtype in df.dtypes if dtype.startswith("array")
        }
        df = df.withColumns(json_cols)
        df.write.csv(path, **CSV_DIALECT)
    else:
        df.write.parquet(path)
    return read_table(Location(df.sparkSession, path), df.schema)


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("raceform").setLevel(logging.INFO)
    spark = build_session()
    try:
        result_df = _call_with_options(
            discover_jobs()[args.job], {"spark": spark, **vars(args)}
        )
    except (RaceformError, ValueError) as error:
        print(f"{args.job}: {error}", file=sys.stderr)
        return 1
    if args.save:
        result_df = _write_and_reload(result_df, args.save)
    result_df.show(args.show, truncate=40)
    return 0
