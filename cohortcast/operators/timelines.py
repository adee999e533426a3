"""Per-user revision timelines that avoid sorting a skewed user's rows in a single task.

The log is bucketed into time spans with roughly equal row counts. Window functions run first
within each user's spans, then across spans using only each span's first and last row. A task thus
processes either one span of a user or two rows per span, however the revisions cluster in time.
"""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cohortcast.frames import group_by_task_range, get_slice_count
from cohortcast.functions.times import epoch_seconds

MAX_SPANS = 4096


def _compute_span_boundaries(df: DataFrame) -> list[float]:
    """Return ascending split points on `seconds` that give spans of roughly equal row count."""
    n_spans = min(get_slice_count(df), MAX_SPANS)
    probabilities = ", ".join(f"{n} / {n_spans}" for n in range(n_spans))
    quantiles = F.expr(
        f"percentile_approx(seconds, array({probabilities}), {4 * n_spans})"
    )
    partial_quantiles = group_by_task_range(df).agg(quantiles.alias("cuts"))
    splits = (
        partial_quantiles.select(F.explode("cuts").alias("seconds"))
        .agg(quantiles)
        .first()[0]
    )
    return [-math.inf, *sorted(set(splits or [0.0])), math.inf]


def build_timeline(revisions: DataFrame) -> DataFrame:
    """Deduplicate revisions by user and timestamp, and assign each to a `span`.

    Rows with a null `user_id` or `calc_dt` are dropped. Duplicates resolve to the largest forecast.
    """
    df = revisions.where(F.isnotnull("user_id") & F.isnotnull("calc_dt"))
    df = df.withColumn("seconds", epoch_seconds(F.col("calc_dt")))
    return (
        Bucketizer(
            splits=_compute_span_boundaries(df), inputCol="seconds", outputCol="span"
        )
        .transform(df)
        .groupBy("user_id", "span", "calc_dt")
        .agg(F.max("forecast_1m_usd").alias("forecast_1m_usd"))
    )


def _span_windows() -> tuple[WindowSpec, WindowSpec]:
    """Return two per-user windows: one within a span and one over all span boundary rows."""
    window = Window.orderBy("calc_dt")
    return window.partitionBy("user_id", "span"), window.partitionBy(
        "user_id", "inner_span"
    )


def with_previous_revision(timeline: DataFrame) -> DataFrame:
    """Add `previous`, a struct of the user's prior revision (null for the first), to a timeline."""
    in_span, across_spans = _span_windows()
    lagged = F.lag(F.struct("calc_dt", "forecast_1m_usd"))
    is_interior = F.isnotnull("previous") & F.isnotnull("next_time")
    window_cols = {
        "previous": lagged.over(in_span),
        "next_time": F.lead("calc_dt").over(in_span),
    }
    return (
        timeline.withColumns(window_cols)
        .withColumn("inner_span", F.when(is_interior, F.col("span")))
        .withColumn("previous", F.coalesce("previous", lagged.over(across_spans)))
        .select(*timeline.columns, "previous")
    )


def to_validity_intervals(timeline: DataFrame) -> DataFrame:
    """Keep the timeline rows where the forecast changes, adding the next change time as `valid_to`.

    Comparison is null-safe, and NaN equals NaN. Each user's last interval is open-ended.
    """
    in_span, across_spans = _span_windows()
    later_spans = across_spans.orderBy(F.desc("calc_dt")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Wrap in a struct to distinguish a null forecast from a missing previous row.
    forecast = F.struct("forecast_1m_usd")
    is_unchanged = forecast.eqNullSafe(F.col("previous"))
    is_interior = F.isnotnull("previous") & F.isnotnull("valid_to")
    span_intervals = (
        timeline.withColumn("previous", F.lag(forecast).over(in_span))
        .where(~is_unchanged)
        .withColumn("valid_to", F.lead("calc_dt").over(in_span))
        .withColumn("inner_span", F.when(is_interior, F.col("span")))
    )
    # If a span starts with an unchanged forecast, its first change is its second row, if any.
    change_time = F.when(is_unchanged, F.col("valid_to")).otherwise(F.col("calc_dt"))
    previous = F.coalesce("previous", F.lag(forecast).over(across_spans))
    return (
        span_intervals.withColumn("previous", previous)
        .withColumn(
            "valid_to", F.coalesce("valid_to", F.min(change_time).over(later_spans))
        )
        .where(~is_unchanged)
        .select(*timeline.columns, "valid_to")
    )
