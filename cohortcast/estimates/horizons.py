"""Growth coefficients for horizons other than the default of one month to three months."""

from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.money import growth_coefficient
from cohortcast.operators.coefficients import segment_totals
from cohortcast.operators.cohorts import filter_registered_users
from cohortcast.operators.payments import counted_payments
from cohortcast.operators.revenue import is_buyer, aggregate_per_user, revenue_through
from cohortcast.periods import month_of, shift_month
from cohortcast.rules import RULES, Rules


def horizon_pairs(
    users: DataFrame,
    payments: DataFrame,
    first_month: date,
    last_month: date,
    base_days: Sequence[int],
    target_days: Sequence[int],
    rules: Rules = RULES,
) -> DataFrame:
    """Compute a coefficient per segment for every (`base_day`, `target_day`) pair in one pass.

    The cohort consists of users registered from `first_month` through `last_month`. Buyer status
    is evaluated separately for each base horizon.
    """
    since = month_of(first_month)
    before = shift_month(last_month, 1)
    horizon_days = sorted({*base_days, *target_days})
    eligible_payments = counted_payments(
        payments, rules, since, before + timedelta(days=horizon_days[-1])
    )
    revenue_aggs = {f"through_{day}": revenue_through(day) for day in horizon_days}
    pairs = [
        F.struct(
            F.lit(base).alias("base_day"),
            F.lit(target).alias("target_day"),
            F.col(f"through_{base}").alias("rev_1m"),
            F.col(f"through_{target}").alias("rev_3m"),
        )
        for base in base_days
        for target in target_days
    ]
    user_revenue = aggregate_per_user(
        filter_registered_users(users, since, before), eligible_payments, revenue_aggs
    )
    buyers = user_revenue.select(*rules.attributes, F.inline(F.array(*pairs))).where(
        is_buyer()
    )
    return segment_totals(buyers, rules.attributes, ["base_day", "target_day"]).select(
        "base_day",
        "target_day",
        *rules.attributes,
        growth_coefficient().alias("coeff"),
        "buyers",
    )


def _saturation_fit(
    base_day: int, far_day: int, tau_range: tuple[float, float]
) -> Column:
    """Fit `a - b * exp(-day / tau)` to cumulative `daily_usd`, normalized to 1 at `base_day`.

    For a fixed `tau` this is a linear regression, so only `tau` needs a grid search. The grid is
    iteratively refined around its best point.
    """

    def fit_curve(daily_usd: np.ndarray) -> tuple[float, float, float]:
        curve = np.cumsum(daily_usd)
        curve = curve / curve[base_day]
        tau_min, tau_max = tau_range
        for grid_size in (400, *[21] * 8):
            taus = np.geomspace(tau_min, tau_max, grid_size)
            decay = np.exp(-np.arange(len(curve)) / taus[:, None])
            centred = decay - decay.mean(axis=1, keepdims=True)
            slopes = centred @ curve / (centred**2).sum(axis=1)
            mse = ((curve - curve.mean() - slopes[:, None] * centred) ** 2).mean(axis=1)
            best_idx = mse.argmin()
            tau_min = taus[max(best_idx - 1, 0)]
            tau_max = taus[min(best_idx + 1, grid_size - 1)]
        extrapolated = curve.mean() + slopes[best_idx] * (
            np.exp(-far_day / taus[best_idx]) - decay[best_idx].mean()
        )
        return (
            np.clip(taus[best_idx], *tau_range),
            np.sqrt(mse[best_idx]),
            extrapolated - 1,
        )

    @F.pandas_udf("tau_days double, rmse double, far_coeff double")
    def fit_curves_udf(curves: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(fit_curve, curves), columns=["tau_days", "rmse", "far_coeff"]
        )

    return fit_curves_udf(F.col("daily_usd").cast("array<double>"))


def extrapolate(
    segments: DataFrame,
    far_day: int = 364,
    tau_range: tuple[float, float] = (5, 500),
    rules: Rules = RULES,
) -> DataFrame:
    """Extrapolate `daily_segment_revenue` curves to `far_day` with a saturating exponential.

    Returns the time constant `tau_days`, the `rmse` of the fit, and `far_coeff`, the growth from
    the first month to `far_day`.
    """
    fitted = segments.withColumn(
        "fit", _saturation_fit(rules.base_day, far_day, tau_range)
    )
    return fitted.select(*rules.attributes, "buyers", "fit.*")
