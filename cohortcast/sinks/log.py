"""A Parquet log that uses entry labels to make appends idempotent."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortcast.frames import conform_to_schema
from cohortcast.sinks.versions import VersionStore

Label = int | str


class AppendLog:
    """A log with `schema` at `path`. Each entry is labelled with its load, batch or run.

    `options` are passed to the Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        options: Mapping | None = None,
    ):
        self._schema = schema
        self._options = options or {}
        self._versions = VersionStore(spark, path)

    def labels(self) -> list[str]:
        """Return all entry labels as strings."""
        return list(self._versions.current().parts)

    def read(self, labels: Iterable[Label] | None = None) -> DataFrame:
        """Read the whole log, or only the entries with the given labels."""
        parts = self._versions.current().parts
        selected_labels = parts if labels is None else map(str, labels)
        return self._versions.scan(
            [parts[label] for label in selected_labels], self._schema
        )

    def append(self, df: DataFrame, label: Label) -> None:
        """Append `df` unless an entry with `label` already exists."""
        if str(label) not in self.labels():
            self.put(df, label)

    def put(
        self, df: DataFrame, label: Label, replaced_labels: Iterable[Label] = ()
    ) -> None:
        """Create or overwrite entry `label` and drop `replaced_labels` in the same commit."""
        with self._versions.changing() as version:
            for old_label in replaced_labels:
                del version.parts[str(old_label)]
            writer = conform_to_schema(df, self._schema).write.options(**self._options)
            version.parts[str(label)] = self._versions.store(writer)
