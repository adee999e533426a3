"""Readers for the input tables in a data directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortcast import schemas
from cohortcast.frames import conform_to_schema
from cohortcast.sinks.versions import VersionStore


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read plain Parquet or the latest version of a versioned table, applying `schema` if given."""
    versions = VersionStore(spark, path)
    if (latest := versions.current()).number:
        return versions.scan(latest.parts.values(), schema)
    df = spark.read.parquet(path)
    return conform_to_schema(df, schema) if schema else df


class DataFolder:
    """Lazily loaded tables stored at `<path>/<table name>.parquet`."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = str(path).rstrip("/")

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return read_table(self._spark, f"{self._path}/{table_name}.parquet", schema)

    @cached_property
    def users(self) -> DataFrame:
        """One row per account."""
        return self._read("users", schemas.USERS_SCHEMA)

    @cached_property
    def payments(self) -> DataFrame:
        """Payment events, including duplicate and conflicting records."""
        return self._read("payments", schemas.PAYMENTS_SCHEMA)

    @cached_property
    def revisions(self) -> DataFrame:
        """The log of one-month forecasts from the production model."""
        return self._read("forecast_1m", schemas.REVISIONS_SCHEMA)

    @cached_property
    def staged_revisions(self) -> DataFrame:
        """The log of one-month forecasts from a candidate model."""
        return self._read("forecast_1m_staged", schemas.REVISIONS_SCHEMA)

    @cached_property
    def coefficients(self) -> DataFrame:
        """The coefficient history written by previous monthly runs."""
        return self._read("coefficients", schemas.COEFFICIENTS_SCHEMA)

    @cached_property
    def projections(self) -> DataFrame:
        """The latest published projections."""
        return self._read("user_forecast_3m", schemas.PROJECTIONS_SCHEMA)

    def delivered_lines(self, feed_name: str) -> DataFrame:
        """Read a feed's raw CSV lines awaiting ingestion."""
        return self._read(f"{feed_name}_csv", schemas.LINES_SCHEMA)
