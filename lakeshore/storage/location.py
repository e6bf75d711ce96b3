"""Path operations on any Hadoop-compatible file system configured in Spark."""

from __future__ import annotations

import uuid
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Location:
    """A file or directory path. Handles only metadata and small text files, never table data."""

    def __init__(self, spark: SparkSession, uri: object):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    def __str__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or ``[]`` if the directory is missing."""
        if not self.exists():
            return []
        names = [
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        ]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> bool:
        """Atomically create a text file in this directory. Return False if it already exists."""
        temp_file = UniquePath(self, "_draft-")
        stream = self._file_system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        published = temp_file.move_to(self / name)
        if not published:
            temp_file.remove()
        return published

    def move_to(self, target: Location) -> bool:
        """Rename this path without overwriting. Return False if the target exists."""
        context = self._hadoop("FileContext").getFileContext(
            self._file_system.getUri(), self._file_system.getConf()
        )
        no_options = self.spark.sparkContext._gateway.new_array(
            self._hadoop("Options$Rename"), 0
        )
        try:
            context.rename(self._path, target._path, no_options)
        except Py4JJavaError:
            if target.exists():
                return False
            raise
        return True

    def _hadoop(self, class_name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{class_name}")

    @cached_property
    def _path(self):
        return self._hadoop("Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class UniquePath(Location):
    """A path with a unique generated name. These are the only paths this library can delete."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.uri}/{prefix}{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)
