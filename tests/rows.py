"""Helpers for defining input and expected rows as tuples, with decimals and times as strings."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from cohortcast import schemas
from cohortcast.frames import from_values

NAN, INFINITY = float("nan"), float("inf")
PARSERS = {
    DecimalType: Decimal,
    DateType: date.fromisoformat,
    TimestampType: datetime.fromisoformat,
    TimestampNTZType: datetime.fromisoformat,
}


def cast_row(row: tuple, schema: StructType) -> tuple:
    """Parse the strings in `row` into decimals, dates and timestamps according to `schema`."""
    return tuple(
        (
            PARSERS.get(type(field.dataType), str)(value)
            if isinstance(value, str)
            else value
        )
        for value, field in zip(row, schema, strict=True)
    )


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.replace(tzinfo=None).isoformat(" ").removesuffix(":00")
    if isinstance(value, Decimal | date):
        return str(value)
    return "NaN" if value != value else value


def collect_in_order(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in DataFrame order, with decimals, dates, timestamps and NaN as strings."""
    table = (df.select(*columns) if columns else df).toArrow()
    return [tuple(map(_normalize_value, row.values())) for row in table.to_pylist()]


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows like `collect_in_order`, then sort by string value with nulls last."""
    rows = collect_in_order(df, *columns)
    return sorted(rows, key=lambda row: [(value is None, str(value)) for value in row])


class DataFrameBuilder:
    """Builds DataFrames for the input tables from tuples."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def frame(self, schema: StructType, *rows: tuple) -> DataFrame:
        return from_values(self.spark, [cast_row(row, schema) for row in rows], schema)

    def users(self, *rows: tuple) -> DataFrame:
        return self.frame(schemas.USERS_SCHEMA, *rows)

    def similar_users(self, registered_at: str, *user_ids: str) -> DataFrame:
        return self.users(
            *[(user_id, "US", "25-34", "F", registered_at) for user_id in user_ids]
        )

    def payments(self, *rows: tuple) -> DataFrame:
        return self.frame(schemas.PAYMENTS_SCHEMA, *rows)

    def revisions(self, *rows: tuple) -> DataFrame:
        return self.frame(schemas.REVISIONS_SCHEMA, *rows)

    def coefficients(self, *rows: tuple) -> DataFrame:
        return self.frame(schemas.COEFFICIENTS_SCHEMA, *rows)

    def projections(self, *rows: tuple) -> DataFrame:
        return self.frame(schemas.PROJECTIONS_SCHEMA, *rows)

    def lines(self, file_name: str, *lines: str | None) -> DataFrame:
        rows = [
            (line_id, file_name, line) for line_id, line in enumerate(lines, start=1)
        ]
        return self.frame(schemas.LINES_SCHEMA, *rows)
