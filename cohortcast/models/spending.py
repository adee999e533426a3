"""Supervised models of future user spend, each trained on users whose outcome is known."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.frames import repartition_for_row_count, exceeds_core_capacity
from cohortcast.functions.money import or_zero, ratio, total_where
from cohortcast.functions.times import day_offset, in_horizon
from cohortcast.models.regression import (
    activity_measures,
    exposure,
    recent_daily_usd,
    with_prediction,
    with_features,
)
from cohortcast.operators.cohorts import select_cohort_columns, filter_registered_users
from cohortcast.operators.payments import counted_payments
from cohortcast.operators.revenue import (
    horizon_payments,
    horizons,
    is_buyer,
    aggregate_per_user,
    revenue_through,
)
from cohortcast.periods import month_of, shift_month
from cohortcast.rules import DEFAULT_LIMITS, RULES, Limits, Rules
from cohortcast.workspace import checkpoint

# Spark initialises a Poisson fit to this value wherever a label is 0. Labels are scaled to have it
# as their mean, since the fit overshoots when the initial value is far too low.
POISSON_START = 0.1


def _with_expected_usd(
    users: DataFrame, training: DataFrame, rules: Rules
) -> DataFrame:
    """Add `expected_usd` to `users`, using a model fitted on the `future_usd` of `training`.

    A Poisson regression predicts a multiple of each user's observed spend, which makes it a ratio
    of sums like the coefficients: every dollar has equal weight, regardless of the user.
    """
    future_usd = F.greatest("future_usd", F.lit(0))
    overall_ratio = training.agg(ratio(F.sum(future_usd), F.sum(exposure()))).first()[0]
    label_scale = exposure() * (overall_ratio or 1.0) / POISSON_START
    targets = {"label": future_usd / label_scale, "weight": exposure()}
    predictions = with_prediction(
        users, training.withColumns(targets), "poisson", rules
    )
    return predictions.withColumn("expected_usd", F.col("prediction") * label_scale)


def _repartitioned_cohort(
    users: DataFrame, payments: DataFrame, before: date, rules: Rules
) -> DataFrame:
    """Return users registered before `before`, repartitioned if needed for the `payments` join."""
    cohort = select_cohort_columns(
        filter_registered_users(users, before=before), rules.attributes
    )
    n_rows = users.count() + payments.count()
    return (
        repartition_for_row_count(cohort, ["user_id"], n_rows)
        if exceeds_core_capacity(cohort, n_rows)
        else cohort
    )


def _snapshot_at_age(
    users: DataFrame,
    payments: DataFrame,
    before: date,
    cutoff_day: int,
    outcomes: dict[str, Column],
    rules: Rules,
) -> DataFrame:
    """Build features as of `cutoff_day`, plus `outcomes`, for users registered before `before`."""
    measures = (
        activity_measures(cutoff_day - F.col("day_offset"), cutoff_day + 1) | outcomes
    )
    eligible_payments = horizon_payments(payments, None, before, rules)
    cohort = _repartitioned_cohort(users, payments, before, rules)
    return with_features(
        checkpoint(aggregate_per_user(cohort, eligible_payments, measures, how="left"))
    )


def first_month_revenue(
    users: DataFrame,
    payments: DataFrame,
    since: date,
    before: date,
    cutoff_day: int = 6,
    limits: Limits = DEFAULT_LIMITS,
    rules: Rules = RULES,
) -> DataFrame:
    """Predict `forecast_1m_usd` from the early activity of users registered in `[since, before)`.

    The model is trained on all earlier users, including non-payers. Forecasts always pass the
    quality gate's range checks. `rev_1m` is the user's actual revenue.
    """
    outcomes = {
        "rev_1m": or_zero(revenue_through(rules.base_day)),
        "future_usd": or_zero(revenue_through(rules.base_day, cutoff_day + 1)),
    }
    snapshot = _snapshot_at_age(users, payments, before, cutoff_day, outcomes, rules)
    is_new = F.col("reg_date") >= since
    predictions = _with_expected_usd(
        snapshot.where(is_new), snapshot.where(~is_new), rules
    )
    forecast = F.least(
        F.col("seen_usd") + F.col("expected_usd"), F.lit(float(limits.max_usd))
    )
    return predictions.select(
        "user_id", "reg_date", forecast.alias("forecast_1m_usd"), "rev_1m"
    )


def three_month_revenue(
    users: DataFrame,
    payments: DataFrame,
    since: date,
    before: date,
    rules: Rules = RULES,
) -> DataFrame:
    """Predict three-month revenue (`predicted_usd`) for buyers registered in `[since, before)`.

    The model is trained on the first month of all earlier buyers. `baseline_usd` applies their
    single overall coefficient, and `rev_3m` is the buyer's actual revenue.
    """
    future_usd = or_zero(revenue_through(rules.target_day, rules.base_day + 1))
    outcomes = horizons(rules) | {"future_usd": future_usd}
    buyers = _snapshot_at_age(
        users, payments, before, rules.base_day, outcomes, rules
    ).where(is_buyer())
    is_new = F.col("reg_date") >= since
    training = buyers.where(~is_new)
    baseline_coeff = training.agg(ratio(F.sum("rev_3m"), F.sum("rev_1m"))).first()[0]
    return _with_expected_usd(buyers.where(is_new), training, rules).select(
        "user_id",
        "reg_date",
        "rev_1m",
        "rev_3m",
        (F.col("rev_1m") * F.lit(baseline_coeff).cast("double")).alias("baseline_usd"),
        (F.col("rev_1m") + F.col("expected_usd")).alias("predicted_usd"),
    )


def later_payment_chance(
    users: DataFrame,
    payments: DataFrame,
    since: date,
    before: date,
    rules: Rules = RULES,
) -> DataFrame:
    """Predict `pay_probability` in months two and three for users registered in `[since, before)`.

    The model is a logistic regression on the first month of all earlier users. `paid_later`
    indicates whether the user actually paid in that period.
    """
    is_later_charge = in_horizon(rules.target_day, rules.base_day + 1) & (
        F.col("n_charges") > 0
    )
    outcomes = {"paid_later": F.count_if(is_later_charge) > 0}
    snapshot = _snapshot_at_age(
        users, payments, before, rules.base_day, outcomes, rules
    )
    is_new = F.col("reg_date") >= since
    targets = {"label": F.col("paid_later").cast("double"), "weight": F.lit(1.0)}
    training = snapshot.where(~is_new).withColumns(targets)
    return with_prediction(snapshot.where(is_new), training, "binomial", rules).select(
        "user_id",
        "reg_date",
        F.col("prediction").alias("pay_probability"),
        "paid_later",
    )


def _period_snapshot(start: date, n_months: int) -> Column:
    """Build a struct of activity and `age_days` the day before a period, plus its `future_usd`."""
    as_of_date = F.lit(start - timedelta(days=1))
    end = shift_month(start, n_months)
    measures = activity_measures(F.datediff(as_of_date, "pay_date"), 30 * n_months) | {
        "future_usd": total_where(
            (F.col("pay_date") >= start) & (F.col("pay_date") < end)
        ),
        "age_days": day_offset(as_of_date),
    }
    return F.struct(*[measure.alias(name) for name, measure in measures.items()])


def next_period_revenue(
    users: DataFrame,
    payments: DataFrame,
    start: date,
    n_months: int = 3,
    rules: Rules = RULES,
) -> DataFrame:
    """Return `predicted_usd` for all existing users over `n_months` from the month of `start`.

    The model is trained on user snapshots from one period earlier, labelled with their revenue
    since then. `last_usd` is that revenue, and `future_usd` is the target period's actual revenue.

    A bulk-buying account may have no comparable training examples, but its many charges give a
    reliable run rate. The prediction blends that run rate with the model, weighted by `bulk`.
    """
    start = month_of(start)
    snapshot_exprs = {
        "then": _period_snapshot(shift_month(start, -n_months), n_months),
        "now": _period_snapshot(start, n_months),
    }
    eligible_payments = counted_payments(
        payments, rules, before=shift_month(start, n_months)
    )
    cohort = _repartitioned_cohort(users, payments, start, rules)
    snapshots = checkpoint(
        aggregate_per_user(cohort, eligible_payments, snapshot_exprs, how="left")
    )

    def build_features(snapshot_name: str) -> DataFrame:
        last_usd = F.col("then.future_usd").alias("last_usd")
        snapshot = snapshots.select(
            "user_id", *rules.attributes, last_usd, f"{snapshot_name}.*"
        )
        age_months = F.col("age_days") / 30
        return with_features(
            snapshot.where(age_months >= 0), youth=1 / (1 + age_months)
        )

    bulk_weight = F.col("signals.bulk")
    run_rate_usd = recent_daily_usd(30 * n_months) * 30 * n_months
    blended_usd = (1 - bulk_weight) * F.col("expected_usd") + bulk_weight * run_rate_usd
    return _with_expected_usd(
        build_features("now"), build_features("then"), rules
    ).select("user_id", "last_usd", blended_usd.alias("predicted_usd"), "future_usd")
