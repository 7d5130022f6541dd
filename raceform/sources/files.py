"""File utilities backed by the same Hadoop file system that Spark uses for a path."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()
        self._made_here = False

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    def mounted_path(self) -> str | None:
        """Return the local file system path, or None if the URI scheme is not ``file``."""
        uri = self._path.toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._made_here = self._made_here or not self.exists()
        self._fs.mkdirs(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names that match a glob, or ``[]`` if the folder is missing."""
        statuses = self._fs.globStatus((self / pattern)._path) or []
        return sorted(status.getPath().getName() for status in statuses)

    def stamp(self) -> list[int]:
        """Return the file count, total size and modification time, for change detection."""
        summary = self._fs.getContentSummary(self._path)
        modified_at = self._fs.getFileStatus(self._path).getModificationTime()
        return [summary.getFileCount(), summary.getLength(), modified_at]

    def new_folder(self, prefix: str) -> "Location":
        """Create a uniquely named subfolder."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        folder.make_folder()
        return folder

    def temporary_folder(self, prefix: str) -> "Location":
        """Create a uniquely named subfolder that is deleted when Spark exits."""
        folder = self.new_folder(prefix)
        folder._fs.deleteOnExit(folder._path)
        return folder

    @contextmanager
    def folder_for_now(self, prefix: str) -> Iterator["Location"]:
        """Yield a temporary subfolder that is deleted when the block exits."""
        folder = self.new_folder(prefix)
        try:
            yield folder
        finally:
            folder.remove_own()

    def remove_own(self) -> None:
        """Recursively delete this folder, which must have been created by this instance."""
        if not self._made_here:
            raise PermissionError(f"{self} was not made by this run")
        self._fs.delete(self._path, True)

    def move_into(self, folder: "Location") -> None:
        folder.make_folder()
        if not self._fs.rename(self._path, (folder / self.name)._path):
            raise OSError(f"could not move {self} into {folder}")

    def rename(self, name: str) -> None:
        """Rename this file within its parent folder."""
        target = Location(self.spark, self._path.getParent().toString()) / name
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {name}")

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        """Create a JSON file atomically by writing a temporary file and renaming it."""
        if self.exists():
            raise FileExistsError(self.uri)
        temp_file = Location(self.spark, f"{self.uri}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(bytearray(json.dumps(value, indent=2).encode()))
        finally:
            stream.close()
        if not self._fs.rename(temp_file._path, self._path):
            raise OSError(f"could not create {self.uri}")
