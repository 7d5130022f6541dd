"""Resolve a job's tables from a read-only input folder and an output folder that overrides it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from raceform.errors import MissingTableError
from raceform.functions.text import driver_slug
from raceform.schemas import DEFAULT_SERIES_ID, SCHEMAS
from raceform.session import tune_partitions
from raceform.sources.files import Location
from raceform.sources.formats import (
    empty_table,
    read_csv,
    read_parquet,
    add_missing_columns,
)
from raceform.sources.scratch import scratch_folder
from raceform.sources.snapshots import latest_version, read_snapshot, write_parquet

# Maps an input table to the output table that supersedes it once written.
OUTPUT_TABLE_BY_INPUT = {
    "race_results": "results",
    "race_entries": "entries",
    "race_qualifying": "qualifying",
    "race_facts": "race_meta",
    "weather_reports": "weather",
    "track_facts": "track_meta",
}

_POSITION_COLUMNS = ("row_id", "page_id", "run_id", "request_id")


def read_table(
    path: Location, schema: StructType | None = None, *, position: str | None = None
) -> DataFrame:
    """Read a snapshot written by a job, or any Parquet or ``.csv`` path.

    Declared columns are renamed and cast to match ``schema``, and other columns pass through. A
    missing path returns an empty DataFrame. ``position`` names a row number column to add, in file
    order, if the files lack it.
    """
    schema = schema or StructType()
    if not path.exists():
        return empty_table(path.spark, schema)
    if path.name.endswith(".csv"):
        return read_csv(path, schema, position=position)
    if not path.name.endswith(".parquet") and latest_version(path):
        return read_snapshot(path)
    return read_parquet(path, schema, position=position)


def _with_implied_keys(df: DataFrame) -> DataFrame:
    """Add missing key columns: the default ``series_id`` and a name-derived ``driver_id``."""
    derived_keys = {
        "series_id": ("season", F.lit(DEFAULT_SERIES_ID).cast("long")),
        "driver_id": ("driver", driver_slug("driver")),
    }
    for key, (required_column, value) in derived_keys.items():
        if required_column in df.columns and key not in df.columns:
            df = df.withColumn(key, value)
    return df


class Warehouse:
    """Provides access to the input and output tables of a job run.

    Inputs are ``<name>.parquet`` or ``<name>.csv`` in ``data_dir`` and are never modified. Outputs
    are written to ``out_dir``, which defaults to a scratch folder that lasts for the Spark
    application. Jobs that share an output folder build on each other's tables.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark = spark
        self.inputs = Location(spark, data_dir)
        if not self.inputs.exists():
            raise MissingTableError(f"there is no input folder {self.inputs}")
        self.outputs = (
            Location(spark, out_dir) if out_dir else scratch_folder(spark, "output")
        )
        tune_partitions(spark, sum(self._stored_bytes(name) for name in SCHEMAS))

    def _stored_bytes(self, name: str) -> int:
        """Return the size of an input table or its superseding output, whichever is larger."""
        output_version = (
            latest_version(self.outputs / OUTPUT_TABLE_BY_INPUT[name])
            if name in OUTPUT_TABLE_BY_INPUT
            else None
        )
        paths = (self.input_path(name), output_version and output_version.folder)
        return max((path.stamp()[1] for path in paths if path), default=0)

    def input_path(self, name: str) -> Location | None:
        paths = (
            self.inputs / f"{name}.{extension}" for extension in ("parquet", "csv")
        )
        return next((path for path in paths if path.exists()), None)

    def given(self, name: str, source: str | None = None) -> DataFrame:
        """Read an input table with all declared columns; return an empty one if it is missing.

        ``source`` is the name or path of a table to read instead, which must exist.
        """
        schema = SCHEMAS[name]
        path = self.locate(source) if source else self.input_path(name)
        if path is None:
            return empty_table(self.spark, schema)
        position = next((c for c in _POSITION_COLUMNS if c in schema.names), None)
        df = read_table(path, schema, position=position)
        return add_missing_columns(_with_implied_keys(df), schema)

    def stored(self, name: str) -> DataFrame | None:
        """Read an output table, or return None if no job has written it yet."""
        folder = self.outputs / name
        return read_snapshot(folder) if latest_version(folder) else None

    def current(self, name: str) -> DataFrame:
        """Read the output table that supersedes an input, falling back to the input table."""
        output_df = self.stored(OUTPUT_TABLE_BY_INPUT[name])
        return self.given(name) if output_df is None else output_df

    def current_if_any(self, name: str) -> DataFrame | None:
        """Like ``current``, but return None if neither table exists."""
        return (
            self.current(name)
            if self.input_path(name)
            else self.stored(OUTPUT_TABLE_BY_INPUT[name])
        )

    def locate(self, table: str) -> Location:
        """Resolve a table's location from its output name, input name or full path."""
        if "/" in table:
            path = Location(self.spark, table)
        else:
            output = self.outputs / table
            path = output if latest_version(output) else self.input_path(table)
        if path is None or not path.exists():
            raise MissingTableError(f"there is no table {table!r}")
        return path

    def find(self, table: str) -> DataFrame:
        """Read any table derived from results, such as the master or features table.

        If a file lacks ``row_id``, one is generated in file order so later rows take precedence.
        """
        df = read_table(self.locate(table), SCHEMAS["race_results"], position="row_id")
        return _with_implied_keys(df)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new version of an output table and return a DataFrame that reads it."""
        return write_parquet(df, self.outputs / name)
