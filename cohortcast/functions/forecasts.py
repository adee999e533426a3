"""Expressions over a revision's `forecast_1m_usd` and `calc_dt`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortcast.rules import DEFAULT_LIMITS, Limits


def revision_rank() -> Column:
    """Return a struct sort key whose maximum identifies a user's current revision.

    Revisions are ordered by `calc_dt`, then by forecast. A null `calc_dt` ranks as the latest,
    so that the revision reaches validation instead of being masked by an older one.
    """
    return F.struct(F.isnull("calc_dt").alias("undated"), "calc_dt", "forecast_1m_usd")


def is_negative() -> Column:
    """Return whether the forecast is below 0."""
    return F.col("forecast_1m_usd") < 0


def is_above_ceiling(limits: Limits = DEFAULT_LIMITS) -> Column:
    """Return whether the forecast exceeds `limits.max_usd`. Spark orders NaN above every number."""
    return F.col("forecast_1m_usd") > limits.max_usd


def is_valid_forecast(limits: Limits = DEFAULT_LIMITS) -> Column:
    """Return whether the forecast is between 0 and `limits.max_usd`, inclusive."""
    return F.col("forecast_1m_usd").between(0, limits.max_usd)


def invalid_forecast_conditions(limits: Limits = DEFAULT_LIMITS) -> dict[str, Column]:
    """Return the predicates that flag invalid forecasts, keyed by count column name."""
    return {
        "n_null": F.isnull("forecast_1m_usd"),
        "n_negative": is_negative(),
        "n_ceiling": is_above_ceiling(limits),
    }
