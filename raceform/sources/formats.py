"""Read CSV and Parquet files and apply their declared schemas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType, StringType, StructType

from raceform.functions.text import null_if_empty, to_number, trim_whitespace
from raceform.operators.ordered import Slices, with_running_totals
from raceform.schemas import HEADER_ALIASES
from raceform.sources.files import Location
from raceform.sources.scratch import materialize

# RFC 4180 quoting, preserving surrounding whitespace and microsecond precision.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def read_csv(
    path: Location,
    schema: StructType | None = None,
    *,
    position: str | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Read a CSV file, or a folder of files that have the same header.

    Columns are matched to ``schema`` by name, and types are inferred only for undeclared columns.
    A missing or empty file returns an empty DataFrame. ``position`` names a 1-based row number
    column to add if the files lack it, with files ordered by name. If ``line_end`` is omitted, the
    line separator is detected per file.
    """
    spark, schema = path.spark, schema or StructType()
    if not path.exists():
        return empty_table(spark, schema)
    options = {
        **CSV_DIALECT,
        "multiLine": True,
        "enforceSchema": False,
        "lineSep": line_end,
    }
    df = rename_aliased_columns(spark.read.csv(path.uri, **options), schema)
    if not df.columns:
        return empty_table(spark, schema)
    if undeclared := set(df.columns) - set(schema.names):
        inferred = spark.read.csv(path.uri, **options, inferSchema=True).schema
        schema = StructType(
            [*schema, *(field for field in inferred if field.name in undeclared)]
        )
    normalized_columns = {name: null_if_empty(quoted(name)) for name in df.columns}
    if position and position not in df.columns:
        df = _number_text_records(df, position)
    return cast_declared(df.withColumns(normalized_columns), schema)


def read_parquet(
    path: Location, schema: StructType, *, position: str | None = None
) -> DataFrame:
    """Read Parquet files by column name, with ``schema`` and ``position`` as in ``read_csv``."""
    df = rename_aliased_columns(path.spark.read.parquet(path.uri), schema)
    if position and position not in df.columns:
        df = _number_rows_by_block(
            _with_source_positions(df, F.lit(0), F.col("_metadata.row_index")), position
        )
    return cast_declared(df, schema)


def rename_aliased_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename columns that use a known header alias to their declared names."""
    existing_columns = set(df.columns)
    aliases = {
        header: name
        for header, name in HEADER_ALIASES.items()
        if header in existing_columns
        and name in schema.names
        and name not in existing_columns
    }
    return df.withColumnsRenamed(aliases) if aliases else df


def _with_source_positions(
    df: DataFrame, block_start: Column, row_index: Column
) -> DataFrame:
    file_path = F.col("_metadata.file_path")
    return df.select(
        "*",
        file_path.alias("_file"),
        block_start.alias("_block"),
        row_index.alias("_seen"),
    )


def _number_text_records(df: DataFrame, name: str) -> DataFrame:
    """Add row numbers to a text scan, relying on each file block being read in order by a task.

    The monotonically increasing IDs depend on how files are packed into tasks, which varies with
    cluster size. They are therefore materialized once, and all later steps read that table.
    """
    block_start = F.col("_metadata.file_block_start")
    return _number_rows_by_block(
        materialize(
            _with_source_positions(df, block_start, F.monotonically_increasing_id())
        ),
        name,
    )


def _number_rows_by_block(indexed_df: DataFrame, name: str) -> DataFrame:
    """Add 1-based row numbers without sorting rows, given IDs that are consecutive within a block.

    A row's number is its position within its block plus the row counts of all preceding blocks.
    """
    block_keys = ("_file", "_block")
    blocks = indexed_df.groupBy(*block_keys).agg(
        F.min("_seen").alias("_first"), F.count("*").alias("_n")
    )
    blocks = with_running_totals(blocks, Slices((), block_keys), ["_n"])
    offsets = blocks.select(
        *block_keys, (F.col("_n_before") - F.col("_first") + 1).alias("_shift")
    )
    # Materialize the offsets so Spark knows their size and can broadcast them to avoid a shuffle.
    return (
        indexed_df.join(materialize(offsets), list(block_keys))
        .withColumn(name, F.col("_seen") + F.col("_shift"))
        .drop(*block_keys, "_seen", "_shift")
    )


def quoted(name: str) -> Column:
    """Reference a column by its exact name, as user-supplied names may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def cast_declared(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast existing columns to their declared types; invalid values become null."""
    source_types = {field.name: field.dataType for field in df.schema}
    casts = {
        field.name: _lenient_cast(
            quoted(field.name), source_types[field.name], field.dataType
        )
        for field in schema
        if source_types.get(field.name, field.dataType) != field.dataType
    }
    return df.withColumns(casts) if casts else df


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add any missing declared columns as typed nulls."""
    existing_columns = set(df.columns)
    missing_columns = {
        f.name: F.lit(None).cast(f.dataType)
        for f in schema
        if f.name not in existing_columns
    }
    return df.withColumns(missing_columns) if missing_columns else df


def _lenient_cast(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    if isinstance(target_type, DoubleType) and isinstance(source_type, StringType):
        return to_number(trim_whitespace(value))
    if isinstance(target_type, DoubleType):
        return F.nanvl(value.try_cast(target_type), F.lit(None))
    if isinstance(target_type, IntegralType) and isinstance(source_type, StringType):
        # Tools that store integers as floats write 2024 as 2024.0.
        return F.regexp_replace(value, r"\.0*\z", "").try_cast(target_type)
    return value.try_cast(target_type)
