"""Select each user's current forecast from the revision log."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.forecasts import revision_rank
from cohortcast.operators.cohorts import with_registration
from cohortcast.rules import RULES, Rules
from cohortcast.schemas import REVISIONS_SCHEMA


def current_revisions(revisions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each user's latest revision and `n_revisions`; all null ids form one group.

    `by` lists additional grouping columns, such as an hour or a day.
    With partial aggregation, each task shuffles one row per group regardless of input size.
    """
    latest = revisions.groupBy("user_id", *by).agg(
        F.max(revision_rank()).alias("current"), F.count("*").alias("n_revisions")
    )
    value_cols = ["current.forecast_1m_usd", "current.calc_dt"]
    return latest.select("user_id", *by, *value_cols, "n_revisions")


def revisions_as_of(
    revisions: DataFrame,
    keys: Sequence[str],
    label_col: str,
    filters: Mapping[object, Column],
) -> DataFrame:
    """Return the latest revision as of several points in time, in one pass over the log.

    `filters` maps each snapshot's label, written to `label_col`, to a predicate selecting the
    revisions known at that time. Returns one row per key and snapshot with a matching revision.
    """
    snapshots = [
        F.struct(
            F.lit(label).alias(label_col),
            F.max(F.when(cond, revision_rank())).alias("current"),
        )
        for label, cond in filters.items()
    ]
    return (
        revisions.groupBy(*keys)
        .agg(F.array(*snapshots).alias("moments"))
        .select(*keys, F.inline("moments"))
        .where(F.col("current").isNotNull())
        .select(*keys, label_col, "current.forecast_1m_usd", "current.calc_dt")
    )


def enrich_revisions(
    latest: DataFrame, users: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Add user attributes and `reg_month` to the latest revisions; null for unknown users."""
    user_attributes = with_registration(users).select(
        "user_id", *rules.attributes, "reg_month"
    )
    return latest.select(REVISIONS_SCHEMA.names).join(
        user_attributes, "user_id", "left"
    )


def build_scoring_batch(
    revisions: DataFrame, users: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Build the batch that a refresh validates and scores from the full revision log."""
    return enrich_revisions(current_revisions(revisions), users, rules)
