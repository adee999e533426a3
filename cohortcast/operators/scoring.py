"""Three-month projections from one-month forecasts and the coefficient history."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.forecasts import is_valid_forecast
from cohortcast.functions.money import projection
from cohortcast.functions.times import timestamp_literal
from cohortcast.operators.coefficients import fit
from cohortcast.operators.cohorts import filter_new_users, filter_registered_users
from cohortcast.operators.matching import with_best_segment
from cohortcast.operators.revisions import current_revisions, revisions_as_of
from cohortcast.rules import DEFAULT_LIMITS, RULES, Limits, Rules
from cohortcast.schemas import SCORES_SCHEMA
from cohortcast.workspace import checkpoint


def with_projection(df: DataFrame) -> DataFrame:
    """Add `forecast_3m_usd`, computed from the forecast and coefficient columns."""
    return df.withColumn("forecast_3m_usd", projection())


def match_users_to_segments(
    users: DataFrame, coefficients: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Return users that match a reliable segment, with the best `segment` and its coefficient."""
    return with_best_segment(filter_registered_users(users), coefficients, rules)


def scored_users(
    revisions: DataFrame,
    users: DataFrame,
    coefficients: DataFrame,
    rules: Rules = RULES,
) -> DataFrame:
    """Return the rows of `score` along with their user, revision and segment columns."""
    batch = checkpoint(
        current_revisions(revisions).join(filter_registered_users(users), "user_id")
    )
    return with_projection(with_best_segment(batch, coefficients, rules))


def score(
    revisions: DataFrame,
    users: DataFrame,
    coefficients: DataFrame,
    rules: Rules = RULES,
) -> DataFrame:
    """Project each user's current forecast using the best reliable segment for their month.

    Unknown users and users with no matching segment are dropped. Returns `user_id`,
    `forecast_1m_usd`, `coeff_1m_to_3m` and `forecast_3m_usd`.
    """
    users = users.select("user_id", "registered_at", *rules.attributes)
    return scored_users(revisions, users, coefficients, rules).select(
        SCORES_SCHEMA.names
    )


def score_batch(
    batch: DataFrame, coefficients: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Score a batch that is already enriched with user attributes. See `score`."""
    return with_projection(with_best_segment(batch, coefficients, rules)).select(
        SCORES_SCHEMA.names
    )


def score_at_closes(
    revisions: DataFrame,
    users: DataFrame,
    coefficients: DataFrame,
    close_dates: Sequence[date],
    rules: Rules = RULES,
) -> DataFrame:
    """Return `scored_users` as of the end of each day in `close_dates`, keyed by `closed_on`."""
    filters = {day: F.col("calc_dt").cast("date") <= day for day in close_dates}
    snapshots = revisions_as_of(revisions, ["user_id"], "closed_on", filters)
    return with_projection(
        snapshots.join(match_users_to_segments(users, coefficients, rules), "user_id")
    )


def fit_and_score_month(
    users: DataFrame,
    payments: DataFrame,
    revisions: DataFrame,
    kpi_dt: date,
    rules: Rules = RULES,
) -> DataFrame:
    """Fit coefficients for the month of `kpi_dt` and score the users who registered in it."""
    coefficients = fit(users, payments, kpi_dt, rules)
    return scored_users(revisions, filter_new_users(users, kpi_dt), coefficients, rules)


def filter_valid_scores(
    scores: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Keep rows with a valid forecast and a non-missing projection."""
    return scores.where(is_valid_forecast(limits)).dropna(subset="forecast_3m_usd")


def with_updated_at(scores: DataFrame, run_at: datetime) -> DataFrame:
    """Set `updated_at` to the run timestamp on every row, including unchanged rows."""
    return scores.withColumn("updated_at", timestamp_literal(run_at))
