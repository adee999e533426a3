"""Atomic Parquet writes using versioned manifests.

Spark's overwrite modes delete before writing, so an interrupted job could leave a partial month.
Here each write goes to a new folder and is committed by a numbered manifest listing the table's
folders. Readers use the latest manifest, so they never see uncommitted data, and a DataFrame
read before a write stays valid after it. Concurrent writers to a table are not supported.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from cohortcast.files import FileSystemClient, OwnedFolder
from cohortcast.frames import from_values


@dataclass
class TableVersion:
    """A table snapshot: its data folders by label and its commit metadata."""

    number: int = 0
    parts: dict[str, str] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class VersionStore:
    """Version history of the table at `path`. Folder names are relative to that path."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = str(path).rstrip("/")
        self._lists = f"{self._path}/_versions"
        self._files = FileSystemClient(spark, self._path)
        self._own_lists: dict[int, Callable[[], object]] = {}
        self._own_folders: dict[str, OwnedFolder] = {}

    def current(self) -> TableVersion:
        """Return the latest version, or an empty version 0 if the table does not exist yet."""
        latest = next(self.numbers(), None)
        return self.at(latest) if latest else TableVersion()

    def numbers(self) -> Iterator[int]:
        """Return the available version numbers, newest first."""
        return (
            int(name.split(".")[0])
            for name in self._files.names_descending(self._lists)
        )

    def at(self, version_number: int) -> TableVersion:
        """Load the given version from its manifest."""
        return TableVersion(
            **json.loads(
                self._files.read_text(f"{self._lists}/{_manifest_name(version_number)}")
            )
        )

    @contextmanager
    def changing(self, notes: dict | None = None) -> Iterator[TableVersion]:
        """Yield the current version for modification and commit it as a new version on success."""
        version = self.current()
        if version.number == 0 and set(self._files.names_descending(self._path)) - {
            "data"
        }:
            raise FileExistsError(
                f"{self._path} holds other files; copy them into a new table"
            )
        yield version
        version.number += 1
        version.notes.update(notes or {})
        name, manifest_json = _manifest_name(version.number), json.dumps(vars(version))
        self._own_lists[version.number] = self._files.create_text(
            self._lists, name, manifest_json
        )

    def store(self, writer: DataFrameWriter) -> str:
        """Write to a new, uncommitted folder and return its relative path."""
        staging_folder = self._files.new_folder(f"{self._path}/data")
        relative_path = staging_folder.path.removeprefix(f"{self._path}/")
        self._own_folders[relative_path] = staging_folder
        writer.parquet(staging_folder.path)
        return relative_path

    def subfolders(self, folder: str) -> list[str]:
        """List the entry names in `folder`, such as its partition directories."""
        return list(self._files.names_descending(f"{self._path}/{folder}"))

    def scan(self, folders: Iterable[str], schema: StructType | None) -> DataFrame:
        """Read `folders`. If `schema` is None, at least one file is needed to infer it."""
        paths = [f"{self._path}/{folder}" for folder in folders]
        if schema is not None and not paths:
            return from_values(self._spark, [], schema)
        return self._spark.read.load(paths, "parquet", schema)

    def superseded(self, keep: int = 1) -> list[str]:
        """List the manifest and data paths that the latest `keep` versions do not need.

        Nothing is deleted here. A retention job should delete the paths in the returned order
        while no write is in progress.
        """
        retained_versions, older_versions = self._split(keep)
        folders = [f"data/{name}" for name in self.subfolders("data")]
        return [
            *[f"{self._lists}/{_manifest_name(number)}" for number in older_versions],
            *[
                "/".join([self._path, *unreferenced])
                for unreferenced in self._unused(folders, retained_versions)
            ],
        ]

    def expire(self, keep: int) -> None:
        """Delete all but the latest `keep` versions, along with unreferenced data.

        Only files written by this instance are deleted; use `superseded` to list those from
        earlier runs. Manifests are deleted before their data, so an interrupted call leaves all
        remaining versions intact, and a retry completes the cleanup.
        """
        retained_versions, older_versions = self._split(keep)
        for number in sorted(self._own_lists.keys() & older_versions):
            self._own_lists[number]()
            del self._own_lists[number]
            older_versions.remove(number)
        for folder, *partition in self._unused(
            list(self._own_folders), retained_versions + older_versions
        ):
            self._own_folders[folder].discard(*partition)
            if not partition:
                del self._own_folders[folder]

    def _split(self, keep: int) -> tuple[list[int], list[int]]:
        if keep < 1:
            raise ValueError("at least one version must be kept")
        version_numbers = list(self.numbers())
        return version_numbers[:keep], version_numbers[keep:]

    def _unused(
        self, folders: list[str], version_numbers: list[int]
    ) -> Iterator[tuple[str, ...]]:
        """Yield the folders, or partitions within them, not referenced by any given version."""
        referenced = {
            part
            for number in version_numbers
            for part in self.at(number).parts.values()
        }
        referenced_parents = {part.rpartition("/")[0] for part in referenced}
        for folder in folders:
            if folder in referenced_parents:
                names = self.subfolders(folder)
                yield from (
                    (folder, name)
                    for name in names
                    if f"{folder}/{name}" not in referenced
                )
            elif folder not in referenced:
                yield (folder,)


def _manifest_name(version_number: int) -> str:
    return f"{version_number:012d}.json"
