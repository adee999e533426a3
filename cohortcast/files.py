"""Hadoop file system operations that the DataFrame API does not provide."""

from collections.abc import Callable, Iterator
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class OwnedFolder(NamedTuple):
    """A uniquely named folder owned by this run. A run may only delete folders it owns.

    `discard` deletes the folder, or a single entry in it if given a name.
    """

    path: str
    discard: Callable[..., object]


class FileSystemClient:
    """Client for the Hadoop file system at `location`, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of `path`, including its scheme."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def names_descending(self, folder: str) -> Iterator[str]:
        """List non-hidden names in `folder` in descending order; empty if it does not exist."""
        sorted_entries = self._system.globStatus(self._path(f"{folder}/[^_.]*")) or []
        return (entry.getPath().getName() for entry in reversed(sorted_entries))

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, folder: str, name: str, text: str) -> Callable[[], object]:
        """Create a file atomically, failing if it exists. Return a callback that deletes it."""
        temp_path = self._path(f"{folder}/_{uuid4().hex}")
        final_path = self._path(f"{folder}/{name}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._system.exists(final_path) or not self._system.rename(
            temp_path, final_path
        ):
            self._system.delete(temp_path, False)
            raise FileExistsError(f"{folder}/{name} was written by another run")
        return lambda: self._system.delete(final_path, False)

    def new_folder(self, parent: str) -> OwnedFolder:
        """Return a uniquely named folder under `parent`, owned by this run."""
        path = f"{parent}/{uuid4().hex}"

        def discard(entry: str = "") -> None:
            self._system.delete(self._path(f"{path}/{entry}"), True)

        return OwnedFolder(path, discard)
