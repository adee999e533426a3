"""A versioned Parquet table with constraint validation and atomic writes."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from cohortcast.frames import conform_to_schema
from cohortcast.operators.joins import join_null_safe
from cohortcast.schemas import TableSpec
from cohortcast.sinks.constraints import enforce_constraints
from cohortcast.sinks.versions import TableVersion, VersionStore
from cohortcast.sinks.views import create_or_replace_view
from cohortcast.workspace import frozen

NULL_PARTITION = "null"
VIEW_METADATA_KEY = "served_as"
SLICES_PER_PARTITION = 32


def _partition_labels(partition_values: Iterable[date | None]) -> set[str]:
    return {
        NULL_PARTITION if value is None else str(value) for value in partition_values
    }


def _partition_label_expr(spec: TableSpec) -> Column | None:
    """Return the bucket or partition label expression, or None if the table has neither."""
    if spec.bucket_by:
        bucket = F.pmod(F.xxhash64(spec.bucket_by), F.lit(spec.n_buckets))
        return F.concat(bucket.cast("string"), F.lit(f"-of-{spec.n_buckets}"))
    if spec.partition_by:
        return F.coalesce(
            F.col(spec.partition_by).cast("string"), F.lit(NULL_PARTITION)
        )
    return None


def _build_writer(df: DataFrame, spec: TableSpec) -> DataFrameWriter:
    """Build a writer that emits one file per small partition and splits large ones across tasks."""
    if (label_expr := _partition_label_expr(spec)) is None:
        return df.write
    rebalance_cols = {"part": label_expr}
    if spec.partition_by:
        rebalance_cols["slice"] = F.pmod(
            F.hash(*df.columns), F.lit(SLICES_PER_PARTITION)
        )
    rebalanced_df = (
        df.withColumns(rebalance_cols).hint("rebalance", *rebalance_cols).drop("slice")
    )
    return rebalanced_df.write.partitionBy("part")


class Table:
    """A versioned table defined by `spec` and stored under `path`.

    Writes accept `notes`, metadata committed atomically with the data to track job progress.
    If `keep_versions` is set, older versions are expired after every write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        keep_versions: int | None = None,
    ):
        if keep_versions is not None and keep_versions < 1:
            raise ValueError("at least one version must be kept")
        self.spark = spark
        self.path = str(path)
        self.spec = spec
        self.versions = VersionStore(spark, path)
        self._keep_versions = keep_versions

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.versions.current().number > 0

    def create_if_absent(self) -> bool:
        """Create an empty table if none exists. Return True if it was created."""
        is_missing = not self.exists()
        if is_missing:
            with self._changing() as version:
                version.parts = {}
        return is_missing

    def read(self, partition_values: Iterable[date | None] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        parts = self.versions.current().parts
        selected_labels = (
            parts.keys()
            if partition_values is None
            else parts.keys() & _partition_labels(partition_values)
        )
        return self._scan(parts[label] for label in sorted(selected_labels))

    def read_version(self, version_number: int) -> DataFrame:
        """Read the table as of the given version, which must not have expired."""
        return self._scan(self.versions.at(version_number).parts.values())

    def serve_as(self, view_name: str) -> None:
        """Expose the table as a SQL view that is updated after every write."""
        self.note({VIEW_METADATA_KEY: view_name})
        self._serve(self.versions.current())

    def expire(self, keep: int) -> None:
        """Delete files written by this run that the latest `keep` versions do not need."""
        self._serve(self.versions.current())
        self.versions.expire(keep)

    def notes(self) -> dict:
        """Return the metadata accumulated across commits."""
        return self.versions.current().notes

    def note(self, metadata: dict) -> None:
        """Commit a metadata-only update, unless the values are already stored."""
        if not metadata.items() <= self.notes().items():
            with self._changing() as version:
                version.notes.update(metadata)

    def overwrite(self, df: DataFrame, notes: dict | None = None) -> None:
        """Replace all rows."""
        with self._changing(notes) as version:
            version.parts = self._partitions(self._store_checked(df))

    def replace_partitions(
        self,
        df: DataFrame,
        partition_values: Iterable[date | None],
        notes: dict | None = None,
    ) -> None:
        """Overwrite the given partitions with `df`, leaving the others unchanged."""
        if not self.spec.partition_by:
            raise ValueError("the table has no partitions")
        labels = _partition_labels(partition_values)
        with self._changing(notes) as version:
            new_parts = self._partitions(self._store_checked(df))
            if unexpected_labels := sorted(new_parts.keys() - labels):
                raise ValueError(
                    f"rows for partitions that are not being replaced: {unexpected_labels}"
                )
            retained_parts = {
                label: folder
                for label, folder in version.parts.items()
                if label not in labels
            }
            version.parts = retained_parts | new_parts

    def upsert(self, df: DataFrame, notes: dict | None = None) -> None:
        """Insert rows with new keys and update rows with existing keys. No rows are deleted.

        `df` is materialized first, so it is computed once and Spark knows its size when choosing
        a strategy for the join with the existing rows. An unbucketed table is fully rewritten,
        which suits jobs that update nearly every row.
        """
        if not self.spec.key or self.spec.partition_by:
            raise ValueError(
                "only a table with a key and without partitions takes upserts"
            )
        if self.spec.bucket_by:
            with frozen(
                conform_to_schema(df, self.spec.schema, self.spec.defaults)
            ) as updates_df:
                self.replace_keys(updates_df.select(*self.spec.key), updates_df, notes)
            return
        with self._changing(notes) as version:
            parts = {"upserted": self._store_checked(df)}
            if version.parts:
                existing_df, updates_df = self._scan(
                    version.parts.values()
                ), self._scan(parts.values())
                unchanged_df = existing_df.join(
                    updates_df, list(self.spec.key), "left_anti"
                )
                parts["untouched"] = self.versions.store(unchanged_df.write)
            version.parts = parts

    def replace_keys(
        self, keys_df: DataFrame, df: DataFrame, notes: dict | None = None
    ) -> None:
        """Replace all rows matching `keys_df` with `df`, rewriting only the affected buckets.

        A table stored with a different bucket count, or without buckets, is fully rewritten once.
        """
        if self.spec.bucket_by not in keys_df.columns:
            raise ValueError(
                "the keys must include the column that the table is bucketed by"
            )
        labels = {
            label
            for (label,) in keys_df.select(_partition_label_expr(self.spec))
            .distinct()
            .collect()
        }
        if not labels:
            self.note(notes or {})
            return
        with self._changing(notes) as version:
            parts = version.parts
            bucket_suffix = f"-of-{self.spec.n_buckets}"
            replaced_labels = [
                label
                for label in parts
                if label in labels or not label.endswith(bucket_suffix)
            ]
            df = conform_to_schema(df, self.spec.schema, self.spec.defaults)
            if replaced_labels:
                existing_df = self._scan(
                    [parts.pop(label) for label in replaced_labels]
                )
                df = join_null_safe(
                    existing_df, keys_df, keys_df.columns, "left_anti"
                ).union(df)
            new_parts = self._partitions(self._store_checked(df))
            if unexpected_labels := sorted(new_parts.keys() & parts.keys()):
                raise ValueError(
                    f"rows for keys that are not being replaced, in {unexpected_labels}"
                )
            version.parts |= new_parts

    @contextmanager
    def _changing(self, notes: dict | None = None) -> Iterator[TableVersion]:
        with self.versions.changing(notes) as version:
            yield version
        self._serve(version)
        if self._keep_versions:
            self.versions.expire(self._keep_versions)

    def _serve(self, version: TableVersion) -> None:
        if view_name := version.notes.get(VIEW_METADATA_KEY):
            folders = [f"{self.path}/{folder}" for folder in version.parts.values()]
            create_or_replace_view(self.spark, view_name, folders, self.spec.schema)

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        return self.versions.scan(folders, self.spec.schema)

    def _store_checked(self, df: DataFrame) -> str:
        """Stage `df` in an uncommitted folder, validate constraints, and return the folder."""
        df = conform_to_schema(df, self.spec.schema, self.spec.defaults)
        folder = self.versions.store(_build_writer(df, self.spec))
        if self.spec.key or self.spec.required:
            enforce_constraints(self._scan([folder]), self.spec)
        return folder

    def _partitions(self, folder: str) -> dict[str, str]:
        if _partition_label_expr(self.spec) is None:
            return {"all": folder}
        names = self.versions.subfolders(folder)
        return {name.removeprefix("part="): f"{folder}/{name}" for name in names}
