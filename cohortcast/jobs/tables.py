"""Table setup: the two output tables, initial loads, and working copies for dry runs."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cohortcast.schemas import HISTORY_TABLE, PROJECTION_TABLE, TableSpec
from cohortcast.sinks.constraints import find_violations
from cohortcast.sinks.table import Table
from cohortcast.sinks.target import Target
from cohortcast.workspace import checkpoint, create_scratch_folder


class Outputs(NamedTuple):
    """The coefficient history and the published projections."""

    history: Target
    projections: Target

    @classmethod
    def under(
        cls, spark: SparkSession, folder: str, keep_versions: int | None = None
    ) -> "Outputs":
        """Return the output tables in `folder`, at the paths that `DataFolder` expects."""
        return cls(
            Table(
                spark, f"{folder}/coefficients.parquet", HISTORY_TABLE, keep_versions
            ),
            Table(
                spark,
                f"{folder}/user_forecast_3m.parquet",
                PROJECTION_TABLE,
                keep_versions,
            ),
        )

    def serve_in(self, database: str) -> None:
        """Expose both Parquet tables as catalog views in `database` and keep them up to date."""
        self.history.serve_as(f"{database}.coefficients")
        self.projections.serve_as(f"{database}.user_forecast_3m")

    def ensure(self) -> dict[str, bool]:
        """Create missing tables, preserving existing data. Returns whether each was created."""
        return {
            name: table.create_if_absent() for name, table in self._asdict().items()
        }


def overwrite_if_valid(df: DataFrame, table: Table) -> DataFrame:
    """Overwrite `table` unless `df` violates its constraints. Returns all violations.

    Every write rejects invalid rows, but its error message lists only a sample of them.
    """
    violations = checkpoint(find_violations(df, table.spec.key, table.spec.required))
    if violations.isEmpty():
        table.overwrite(df)
    return violations


def seed_if_missing(table: Table, df: DataFrame) -> Table:
    """Return `table`, initializing it with `df` if it does not exist."""
    if not table.exists():
        table.overwrite(df)
    return table


def scratch_table(spark: SparkSession, spec: TableSpec) -> Table:
    """Return a handle to a new table in the shared folder, without creating the table."""
    return Table(spark, create_scratch_folder(spark).path, spec)


def working_copy(df: DataFrame, spec: TableSpec, path: str | None = None) -> Table:
    """Return the table at `path`, or a new scratch table, seeded with `df` if it is missing."""
    spark = df.sparkSession
    return seed_if_missing(
        Table(spark, path, spec) if path else scratch_table(spark, spec), df
    )
