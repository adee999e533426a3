"""Match users to segment coefficients.

Users with the same profile (registration month and attributes) match the same segments.
Matching therefore runs once per distinct profile, as an equi-join on each of its roll-ups,
followed by a single lookup per user. There is no fallback to another registration month.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.segments import labels, specificity
from cohortcast.operators.coefficients import filter_reliable_segments
from cohortcast.operators.cube import explode_segments
from cohortcast.operators.joins import join_lookup
from cohortcast.rules import RULES, Rules


def with_matches(
    users: DataFrame,
    coefficients: DataFrame,
    agg_expr: Column,
    rules: Rules,
    how: str = "inner",
) -> DataFrame:
    """Add `agg_expr`, aggregated over the reliable segments that match each user.

    `agg_expr` reads each match from the `segment` struct, which contains `specificity`,
    `priority` and the columns of `coefficients`, and sorts higher for a better match. A profile
    has at most one match per roll-up. With `how="left"`, unmatched users are kept.
    """
    users = users.withColumn(
        "profile", F.struct("reg_month", *labels(rules.attributes))
    )
    profiles = users.select("profile").distinct().select("profile", "profile.*")
    rollups = explode_segments(
        profiles.withColumnRenamed("reg_month", "kpi_dt"), rules.attributes
    )
    segment = F.struct(
        specificity().alias("specificity"), "priority", *coefficients.columns
    )
    profile_matches = (
        rollups.join(
            filter_reliable_segments(coefficients, rules), ["kpi_dt", *rules.attributes]
        )
        .select("profile", segment.alias("segment"))
        .groupBy("profile")
        .agg(agg_expr)
    )
    return join_lookup(users, profile_matches, ["profile"], how).drop("profile")


def with_best_segment(
    users: DataFrame, coefficients: DataFrame, rules: Rules = RULES, how: str = "inner"
) -> DataFrame:
    """Add the best-matching `segment` and its `coeff_1m_to_3m`, even if the latter is null."""
    matched = with_matches(
        users, coefficients, F.max("segment").alias("segment"), rules, how
    )
    return matched.withColumn("coeff_1m_to_3m", F.col("segment.coeff_1m_to_3m"))


def with_candidates(
    users: DataFrame, coefficients: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Add `segments`, an array of all matches sorted from best to worst."""
    sorted_segments = F.sort_array(F.collect_list("segment"), asc=False).alias(
        "segments"
    )
    return with_matches(users, coefficients, sorted_segments, rules)


def explode_ranked_candidates(candidates: DataFrame) -> DataFrame:
    """Explode the output of `with_candidates` into one row per user and `match_rank`."""
    exploded = candidates.select(
        "user_id", F.posexplode("segments").alias("place", "segment")
    )
    return exploded.select(
        "user_id", (F.col("place") + 1).alias("match_rank"), "segment.*"
    )
