"""Regression on point-in-time user features: attributes and payment history up to a cutoff."""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.operators.cube import unpivot_attributes
from cohortcast.operators.joins import join_lookup
from cohortcast.rules import RULES, Rules
from cohortcast.workspace import checkpoint

# Recency weights decay by a factor of e over this fraction of the lookback window.
RECENT_FRACTION = 1 / 3
# Baseline spend, so that users who have not paid yet still have a positive exposure.
BASE_EXPOSURE_USD = 2.0
# Number of paying days at which a frequency feature reaches half its maximum.
HALF_SATURATION_DAYS = 3
# The equivalent number of charges, which only bulk-buying accounts reach.
HALF_SATURATION_CHARGES = 100
RIDGE_PENALTY = 0.001
# The solver's matrix grows quadratically with the number of jointly fitted attribute values.
MAX_JOINT_VALUES = 1000
NEWTON_STEPS = 4


class Family(NamedTuple):
    """A GLM family's variance function and how a multiplicative effect adjusts its mean."""

    variance: Callable[[Column], Column]
    scaled: Callable[[Column, Column], Column]


FAMILIES = {
    "poisson": Family(lambda mean: mean, lambda mean, factor: mean * factor),
    "binomial": Family(
        lambda mean: mean * (1 - mean),
        lambda mean, factor: mean * factor / (1 - mean + mean * factor),
    ),
}


def activity_measures(days_ago: Column, lookback_days: int) -> dict[str, Column]:
    """Build lookback aggregates for `aggregate_per_user`; `days_ago` is 0 on the cutoff day.

    Data after the cutoff is excluded to prevent leakage.
    """
    in_lookback = days_ago.between(0, lookback_days - 1)
    has_charge = in_lookback & (F.col("n_charges") > 0)
    decay = F.exp(-days_ago / (lookback_days * RECENT_FRACTION))
    sum_exprs = {
        "seen_usd": F.when(in_lookback, F.col("amount")),
        "recent_usd": F.when(in_lookback, F.col("amount") * decay),
        "paying_days": F.when(has_charge, 1),
        "recent_days": F.when(has_charge, decay),
        "charges": F.when(in_lookback, F.col("n_charges")),
    }
    # Round to whole millionths so that the sums do not depend on row order.
    measures = {
        name: F.greatest(F.sum(F.rint(expr * 1e6)) / 1e6, F.lit(0.0))
        for name, expr in sum_exprs.items()
    }
    return measures | {
        "recency": F.coalesce(F.max(F.when(has_charge, decay)), F.lit(0.0))
    }


def recent_daily_usd(lookback_days: int) -> Column:
    """Return exponentially weighted mean daily revenue over lookback days since registration."""
    decay = math.exp(-1 / (lookback_days * RECENT_FRACTION))
    n_days = F.least(F.col("age_days") + 1, F.lit(lookback_days))
    return F.col("recent_usd") * (1 - decay) / (1 - decay**n_days)


def exposure() -> Column:
    """Return observed spend plus a baseline. Revenue is predicted as a multiple of this."""
    return F.col("seen_usd") + BASE_EXPOSURE_USD


def with_features(users: DataFrame, **extra_features: Column) -> DataFrame:
    """Add the `signals` feature struct, built from `activity_measures` and `extra_features`.

    Every feature is scaled to [0, 1], so no account falls far outside the training range.
    `smallness` and `bulk` encode account size, so large accounts are modelled on similar ones.
    """
    paying_days = F.col("paying_days")
    recent_days = F.col("recent_days")
    features = {
        "has_paid": F.signum(paying_days),
        "smallness": BASE_EXPOSURE_USD / exposure(),
        "recent_share": F.least(F.col("recent_usd") / exposure(), F.lit(1.0)),
        "habit": paying_days / (paying_days + HALF_SATURATION_DAYS),
        "recent_habit": recent_days / (recent_days + HALF_SATURATION_DAYS),
        "last_paid": F.col("recency"),
        "bulk": 1 - 1 / (1 + (F.col("charges") / HALF_SATURATION_CHARGES) ** 2),
        **extra_features,
    }
    return users.withColumn(
        "signals", F.struct([expr.alias(name) for name, expr in features.items()])
    )


def with_prediction(
    users: DataFrame,
    training: DataFrame,
    family: str,
    rules: Rules = RULES,
    joint_values: int = MAX_JOINT_VALUES,
) -> DataFrame:
    """Add the `prediction` of a generalised linear model of `family`, or 0 if `training` is empty.

    `training` must have `user_id`, `signals`, `label` and `weight`. Each attribute value seen in
    training, including null, gets its own coefficient; unseen values get none. The top values of
    each attribute by weight, `joint_values` in total, are fitted jointly with the features. The
    rest are fitted on the residuals, so there is no limit on attribute cardinality.
    """
    value_cols, index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in rules.attributes]
        for suffix in ("value", "index", "flag")
    )

    def flatten_features(df: DataFrame) -> DataFrame:
        json_values = [F.to_json(F.array(name)) for name in rules.attributes]
        return df.select("*", "signals.*").withColumns(
            dict(zip(value_cols, json_values, strict=True))
        )

    feature_cols = training.schema["signals"].dataType.names
    training = flatten_features(training).select(
        "user_id", *feature_cols, *value_cols, "label", "weight"
    )
    training = checkpoint(training)
    max_labels = max(1, joint_values // len(value_cols))
    top_values = _top_values_by_weight(training, value_cols, max_labels + 1)
    if not any(top_values):
        return users.withColumn("prediction", F.lit(0.0))
    indexer_specs = list(zip(value_cols, index_cols, top_values, strict=True))
    stages = [
        *[
            StringIndexerModel.from_labels(
                labels[:max_labels], value_col, index_col, handleInvalid="keep"
            )
            for value_col, index_col, labels in indexer_specs
        ],
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=[*feature_cols, *one_hot_cols], outputCol="features"),
        GeneralizedLinearRegression(
            family=family,
            weightCol="weight",
            regParam=RIDGE_PENALTY,
            tol=0.01,
            maxIter=200,
        ),
    ]
    model = Pipeline(stages=stages).fit(training)
    training = model.transform(training)
    users = model.transform(flatten_features(users))
    for value_col, index_col, labels in indexer_specs:
        if len(labels) > max_labels:
            effects = _fit_residual_effects(
                training, value_col, F.col(index_col) == max_labels, FAMILIES[family]
            )
            training = _with_effects(training, effects, FAMILIES[family]).drop("effect")
            users = _with_effects(users, effects, FAMILIES[family]).drop("effect")
    return users


def _top_values_by_weight(
    training: DataFrame, columns: list[str], n_values: int
) -> list[list[str]]:
    """Return the top `n_values` values of each column, in descending order of total weight."""
    rank_window = Window.partitionBy("attribute_name").orderBy(
        F.desc("weight"), "attribute_value"
    )
    ranked = (
        unpivot_attributes(training, ["weight"], columns)
        .groupBy("attribute_name", "attribute_value")
        .agg(F.sum(F.rint(F.col("weight") * 1e6)).alias("weight"))
        .select(
            F.row_number().over(rank_window).alias("rank"),
            "attribute_name",
            "attribute_value",
        )
        .where(F.col("rank") <= n_values)
    )
    top_rows = sorted(ranked.collect())
    return [
        [value for _, name, value in top_rows if name == column] for column in columns
    ]


def _fit_residual_effects(
    fitted: DataFrame, column: str, is_tail_value: Column, family: Family
) -> DataFrame:
    """Fit an `effect` for each `column` value outside the joint fit, with the same ridge penalty.

    No two values share a row, so one aggregation computes a Newton step for all of them. Steps are
    clipped to [-1, 1] so that a single large label cannot cause an overshoot.
    """
    weight = F.col("weight")
    mean = F.col("prediction")
    effect = F.col("effect")
    hessian = F.sum(weight * family.variance(mean))
    ridge = RIDGE_PENALTY * fitted.agg(hessian).first()[0]
    gradient = F.sum(weight * (F.col("label") - mean)) - ridge * effect
    step = F.zeroifnull(
        F.try_divide(gradient, F.greatest(hessian + ridge, F.abs(gradient)))
    )
    tail_rows = checkpoint(
        fitted.where(is_tail_value).select("user_id", column, "label", weight, mean)
    )
    effects = tail_rows.select(column, F.lit(0.0).alias("effect")).distinct()
    for _ in range(NEWTON_STEPS):
        by_value = _with_effects(tail_rows, effects, family).groupBy(column, "effect")
        effects = by_value.agg(effect + step).drop("effect").toDF(column, "effect")
    return checkpoint(effects)


def _with_effects(df: DataFrame, effects: DataFrame, family: Family) -> DataFrame:
    """Look up each row's `effect`, defaulting to 0, and apply it to `prediction`."""
    df = join_lookup(df, effects, effects.columns[:1], "left").fillna(0.0, "effect")
    return df.withColumn(
        "prediction", family.scaled(F.col("prediction"), F.exp("effect"))
    )
