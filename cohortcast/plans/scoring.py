"""Project revenue from revisions and coefficients: the full pipelines, then individual steps."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from cohortcast.functions.money import exact_forecast, to_cents
from cohortcast.operators import matching, scoring
from cohortcast.operators.cohorts import filter_registered_users, with_signup_time
from cohortcast.operators.revisions import current_revisions
from cohortcast.periods import AS_OF, KPI_MONTH
from cohortcast.rules import ATTRIBUTES, RULES, Rules
from cohortcast.schemas import COEFFICIENTS_SCHEMA, SCORES_SCHEMA
from cohortcast.sources.folder import DataFolder


def fit_and_score(
    spark: SparkSession,
    data_dir: str,
    kpi_dt: date = KPI_MONTH,
    min_buyers: int = RULES.min_buyers,
) -> DataFrame:
    """Fit a month's coefficients and score the users who registered that month, sorted by ID."""
    data = DataFolder(spark, data_dir)
    rules = Rules(min_buyers=min_buyers)
    scored = scoring.fit_and_score_month(
        data.users, data.payments, data.revisions, kpi_dt, rules
    )
    return scored.select(SCORES_SCHEMA.names).orderBy("user_id")


def custom_segment_forecasts(
    spark: SparkSession,
    data_dir: str,
    kpi_dt: date = KPI_MONTH,
    attributes: Sequence[str] = (*ATTRIBUTES, "weekday", "day_quarter"),
) -> DataFrame:
    """Fit and score with custom segment attributes, listed in descending priority.

    Each row includes the `priority` and `buyers` of the user's matched segment.
    """
    data = DataFolder(spark, data_dir)
    users = with_signup_time(data.users)
    rules = Rules(attributes=tuple(attributes))
    scored = scoring.fit_and_score_month(
        users, data.payments, data.revisions, kpi_dt, rules
    )
    return scored.select(*SCORES_SCHEMA.names, "segment.priority", "segment.buyers")


def score_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project three-month revenue per user from current forecasts and stored coefficients."""
    data = DataFolder(spark, data_dir)
    return scoring.score(data.revisions, data.users, data.coefficients)


def forecast_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each registered user's current forecast to their segment attributes and `reg_month`."""
    data = DataFolder(spark, data_dir)
    user_forecasts = current_revisions(data.revisions).join(
        filter_registered_users(data.users), "user_id"
    )
    return user_forecasts.select("user_id", "forecast_1m_usd", *ATTRIBUTES, "reg_month")


def segment_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each feed user's matching reliable segments in fallback order; scoring uses rank 1."""
    data = DataFolder(spark, data_dir)
    candidates = matching.with_candidates(
        filter_registered_users(data.users), data.coefficients
    )
    feed_user_ids = data.revisions.select("user_id").distinct()
    ranked = matching.explode_ranked_candidates(
        candidates.join(feed_user_ids, "user_id", "left_semi")
    )
    return ranked.select(
        "user_id", "match_rank", *COEFFICIENTS_SCHEMA.names, "specificity", "priority"
    )


def best_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-matching stored segment for each user, including users with no forecast."""
    data = DataFolder(spark, data_dir)
    return scoring.match_users_to_segments(data.users, data.coefficients).select(
        "user_id", "segment.*"
    )


def round_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current forecast raw, as the exact decimal for scoring, and rounded to cents."""
    return current_revisions(DataFolder(spark, data_dir).revisions).select(
        "user_id",
        "forecast_1m_usd",
        exact_forecast().alias("exact_usd"),
        to_cents(exact_forecast()).alias("rounded_usd"),
    )


def project_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the published projections from the inputs stored with them."""
    return scoring.with_projection(DataFolder(spark, data_dir).projections).select(
        SCORES_SCHEMA.names
    )


def stamp_updated_at(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the rows that a refresh would write, with `updated_at` set to `as_of`."""
    return scoring.with_updated_at(score_forecasts(spark, data_dir), as_of)


def ordered_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all projections sorted by user ID for export."""
    return score_forecasts(spark, data_dir).orderBy("user_id")
