"""Plans for inspecting the parsed job inputs."""

from pyspark.sql import DataFrame, SparkSession

from cohortcast.frames import union_with_label
from cohortcast.operators.cohorts import with_registration
from cohortcast.schemas import USERS_SCHEMA
from cohortcast.sources.csv_records import is_accepted, parse_lines
from cohortcast.sources.folder import DataFolder


def source_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the typed rows of all three inputs, labeling each row with its `source`."""
    data = DataFolder(spark, data_dir)
    sources = {
        "users": data.users,
        "payments": data.payments,
        "forecast_1m": data.revisions,
    }
    combined = union_with_label("source", sources)
    return combined.select("source", *combined.drop("source").columns)


def temporal_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted raw user record with its parsed registration timestamp and date."""
    parsed = parse_lines(
        DataFolder(spark, data_dir).delivered_lines("users"), USERS_SCHEMA
    )
    users = with_registration(parsed.where(is_accepted()))
    return users.select("line_id", "line", "registered_at", "reg_date")


def month_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's registration month, which is used to look up their coefficients."""
    users = with_registration(DataFolder(spark, data_dir).users)
    return users.select("user_id", "registered_at", "reg_month")
