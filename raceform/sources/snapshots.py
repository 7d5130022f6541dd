"""Versioned output snapshots: each write adds a version instead of overwriting.

Each write goes to the next numbered subfolder (``v000001``, ``v000002``, ...) and becomes visible
once its commit file exists. As a result, a job can read the table it is replacing, an interrupted
job leaves the previous version current, and user data is never deleted.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any, Literal

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from raceform.errors import MissingTableError
from raceform.session import releasing_shuffles
from raceform.sources.files import Location
from raceform.sources.formats import CSV_DIALECT, read_csv

COMMIT_FILE = "_commit.json"


@dataclass
class Version:
    """A snapshot version's folder and its commit metadata."""

    folder: Location
    facts: dict[str, Any] = field(default_factory=dict)

    @property
    def number(self) -> int:
        return int(self.folder.name[1:])


def _list_version_numbers(folder: Location) -> list[int]:
    return sorted(
        int(name[1:]) for name in folder.names("v[0-9]*") if name[1:].isdigit()
    )


def _version_folder(folder: Location, number: int) -> Location:
    return folder / f"v{number:06d}"


def committed_version(folder: Location, number: int) -> Version | None:
    candidate = _version_folder(folder, number)
    commit_file = candidate / COMMIT_FILE
    return Version(candidate, commit_file.read_json()) if commit_file.exists() else None


def latest_version(folder: Location) -> Version | None:
    """Return the latest committed version, skipping any left uncommitted by an interrupted job."""
    versions = (
        committed_version(folder, number)
        for number in reversed(_list_version_numbers(folder))
    )
    return next((version for version in versions if version), None)


@contextmanager
def new_version(folder: Location) -> Iterator[Version]:
    """Yield an empty version to write to, and commit it if the block exits without an error."""
    version = Version(
        _version_folder(folder, max(_list_version_numbers(folder), default=0) + 1)
    )
    version.folder.make_folder()
    yield version
    (version.folder / COMMIT_FILE).write_json(version.facts)


def write_parquet(df: DataFrame, folder: Location) -> DataFrame:
    """Write ``df`` as a new Parquet version of the table and return a DataFrame that reads it."""
    with releasing_shuffles(df.sparkSession), new_version(folder) as version:
        df.write.mode("append").parquet(version.folder.uri)
        version.facts.update(format="parquet", schema=df.schema.jsonValue())
    return _read_version(version)


def write_csv(df: DataFrame, folder: Location) -> None:
    """Write ``df`` as a new CSV version of the table, with a header in each file."""
    with releasing_shuffles(df.sparkSession), new_version(folder) as version:
        writer = df.write.mode("append").options(**CSV_DIALECT)
        writer.csv(version.folder.uri, lineSep="\n")
        version.facts.update(format="csv", schema=df.schema.jsonValue())


def write_report(
    df: DataFrame, folder: Location, file_format: Literal["json", "text"]
) -> Location:
    """Write a small report as a single file and return its version folder."""
    with new_version(folder) as version:
        writer = df.coalesce(1).write.mode("append").option("ignoreNullFields", False)
        writer.save(version.folder.uri, file_format)
        version.facts.update(format=file_format, schema=df.schema.jsonValue())
    return version.folder


def read_snapshot(folder: Location, *, position: str | None = None) -> DataFrame:
    """Read the table's current version. For CSV, ``position`` is as in ``read_csv``."""
    version = latest_version(folder)
    if version is None:
        raise MissingTableError(f"no table has been stored in {folder}")
    return _read_version(version, position)


def _read_version(version: Version, position: str | None = None) -> DataFrame:
    folder = version.folder
    schema = StructType.fromJson(version.facts["schema"])
    if version.facts["format"] == "csv":
        return read_csv(folder, schema, position=position, line_end="\n")
    return folder.spark.read.schema(schema).load(folder.uri, version.facts["format"])
