"""Helpers for building small input tables and comparing results."""

import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from raceform import sql_specs
from raceform.schemas import SCHEMAS

Record = Mapping[str, Any]

_DEFAULT_TIMESTAMP = datetime(2024, 6, 1, tzinfo=UTC)
_REQUIRED_DEFAULTS = {
    "sked_id": 1,
    "series_id": 1,
    "season": 2024,
    "season_race_num": 1,
    "loaded_at": _DEFAULT_TIMESTAMP,
    "fetched_at": _DEFAULT_TIMESTAMP,
    "recorded_at": _DEFAULT_TIMESTAMP,
    "asked_at": _DEFAULT_TIMESTAMP,
}


def sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def arrow_table(name: str, records: Iterable[Record]) -> pa.Table:
    """Build an input table from partial records, adding sequential IDs and required defaults."""
    schema = to_arrow_schema(SCHEMAS[name])
    rows = [
        {**_REQUIRED_DEFAULTS, schema.names[0]: n, **r}
        for n, r in enumerate(records, start=1)
    ]
    return pa.Table.from_pylist(rows, schema)


def input_table(
    spark: SparkSession, name: str, records: Iterable[Record] = ()
) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, records), SCHEMAS[name])


def write_inputs(directory: Path, **tables: Iterable[Record]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, records in tables.items():
        pq.write_table(arrow_table(name, records), directory / f"{name}.parquet")
    return str(directory)


def read_input(data_dir: str, name: str) -> list[dict[str, Any]]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        if os.path.exists(path := f"{data_dir}/{name}.parquet"):
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return connection


def run_sql_spec(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL spec in DuckDB and return the result as an Arrow table."""
    return pa.table(connect_duckdb(data_dir).sql(sql_specs.build_query(name)))


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted with nulls last."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def file_mtimes(directory: Path) -> dict[Path, int]:
    """Map every file under ``directory`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: Any, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    If ``expected`` is a sequence of records, it is converted using the schema of ``actual``.
    """
    actual = _as_arrow(actual)
    if isinstance(expected, Sequence):
        assert all(set(actual.column_names) <= set(record) for record in expected)
        expected = pa.Table.from_pylist(expected, actual.schema)
    expected = _as_arrow(expected)
    assert _column_types(actual) == _column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, tolerance, tolerance, err_msg=name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def _as_arrow(table: Any) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else pa.table(table)


def _column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _sort_table(table: pa.Table) -> pa.Table:
    sortable = [field for field in table.schema if not pa.types.is_list(field.type)]
    floats_last = sorted(sortable, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in floats_last])
