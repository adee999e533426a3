"""Input schemas and specifications for the tables that the jobs maintain."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from cohortcast.rules import ATTRIBUTES

TEXT = StringType()
COUNT = LongType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
COEFFICIENT = DecimalType(18, 4)
# Keep forecasts as doubles so NaN and extreme values reach the quality checks unchanged.
FORECAST = DoubleType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(base: StructType, **columns: DataType) -> StructType:
    """Return a new schema with `columns` appended to `base`."""
    return StructType(base.fields + schema(**columns).fields)


USERS_SCHEMA = schema(
    user_id=TEXT, country=TEXT, age_group=TEXT, gender=TEXT, registered_at=TIMESTAMP_NTZ
)
PAYMENTS_SCHEMA = schema(
    payment_id=TEXT, user_id=TEXT, amount=MONEY, status=TEXT, created_at=TIMESTAMP_NTZ
)
REVISIONS_SCHEMA = schema(user_id=TEXT, forecast_1m_usd=FORECAST, calc_dt=TIMESTAMP_NTZ)
LINES_SCHEMA = schema(line_id=COUNT, file_name=TEXT, line=TEXT)

COUNTED_PAYMENTS_SCHEMA = schema(
    payment_id=TEXT, user_id=TEXT, amount=MONEY, pay_date=DATE
)
BATCH_SCHEMA = extend_schema(
    REVISIONS_SCHEMA, country=TEXT, age_group=TEXT, gender=TEXT, reg_month=DATE
)
COEFFICIENTS_SCHEMA = schema(
    kpi_dt=DATE,
    country=TEXT,
    age_group=TEXT,
    gender=TEXT,
    coeff_1m_to_3m=COEFFICIENT,
    buyers=COUNT,
)
SCORES_SCHEMA = schema(
    user_id=TEXT,
    forecast_1m_usd=FORECAST,
    coeff_1m_to_3m=COEFFICIENT,
    forecast_3m_usd=MONEY,
)
PROJECTIONS_SCHEMA = extend_schema(SCORES_SCHEMA, updated_at=TIMESTAMP)
FINDINGS_SCHEMA = schema(
    check_order=IntegerType(),
    check_name=TEXT,
    subject=TEXT,
    n_bad=COUNT,
    sample=ArrayType(TEXT),
    message=TEXT,
)


@dataclass(frozen=True)
class TableSpec:
    """Schema, constraints and storage layout of a table.

    Attributes:
        schema: The table schema.
        key: Primary key columns (non-null and jointly unique). Empty for a log.
        required: Additional non-null columns.
        defaults: Default SQL expressions for columns that a write may omit.
        partition_by: Date partition column. Partitions can be read and overwritten individually.
        bucket_by: Alternative to `partition_by`: a column hashed into `n_buckets` buckets, so
            that updating a few keys rewrites only the affected buckets.
    """

    schema: StructType
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    partition_by: str | None = None
    bucket_by: str | None = None
    n_buckets: int = 32


HISTORY_TABLE = TableSpec(
    COEFFICIENTS_SCHEMA,
    key=("kpi_dt", *ATTRIBUTES),
    defaults=dict.fromkeys(ATTRIBUTES, "''"),
    partition_by="kpi_dt",
)
PROJECTION_TABLE = TableSpec(
    PROJECTIONS_SCHEMA,
    key=("user_id",),
    required=("updated_at",),
    defaults={"updated_at": "CURRENT_TIMESTAMP"},
)
SCORE_TABLE = TableSpec(SCORES_SCHEMA, key=("user_id",), bucket_by="user_id")
USER_TABLE = TableSpec(USERS_SCHEMA, key=("user_id",), bucket_by="user_id")
# One row per user, but no primary key: revisions with a null user_id are grouped as one user.
CURRENT_REVISION_TABLE = TableSpec(extend_schema(REVISIONS_SCHEMA, n_revisions=COUNT))
