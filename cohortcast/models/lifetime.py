"""Predict lifetime value from each user's purchase rate, churn probability and basket value.

A purchase is a day with positive revenue, and its basket value is that day's revenue.
"""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.money import total_where
from cohortcast.functions.times import day_offset
from cohortcast.models.purchases import fit_purchase_model, predict_purchases
from cohortcast.operators.cohorts import filter_registered_users
from cohortcast.operators.joins import join_lookup
from cohortcast.operators.payments import counted_payments
from cohortcast.operators.revenue import aggregate_per_user
from cohortcast.rules import RULES, Rules
from cohortcast.workspace import checkpoint


class BasketModel(NamedTuple):
    """The mean basket value and the within- and between-user variances of log basket value."""

    mean_usd: float
    within: float
    between: float

    @property
    def prior_baskets(self) -> float:
        """The weight of the population mean, as an equivalent number of observed baskets."""
        return self.within / self.between

    def basket(self) -> Column:
        """Return a user's mean basket value, shrunk towards the population mean."""
        total_weight = F.col("purchases") + self.prior_baskets
        return (F.col("basket_sum") + self.prior_baskets * self.mean_usd) / total_weight

    def revenue_moments(self, forecast: Column) -> tuple[Column, Column]:
        """Return the mean and second moment of revenue, conditional on at least one purchase.

        `forecast` is the output of `predict_purchases`.
        """
        basket = self.basket()
        uncertainty_factor = F.exp(
            self.within / (F.col("purchases") + self.prior_baskets)
        )
        dispersion_factor = forecast.square + forecast.mean * F.expm1(
            F.lit(self.within)
        )
        second_moment = basket * basket * uncertainty_factor * dispersion_factor
        return basket * forecast.mean / forecast.any, second_moment / forecast.any


def build_purchase_histories(
    users: DataFrame, payments: DataFrame, as_of_date: date, rules: Rules = RULES
) -> DataFrame:
    """Summarize purchases per user registered by `as_of_date`, timed in days since registration."""
    before = as_of_date + timedelta(days=1)
    since_registration = F.col("day_offset") >= 0
    is_purchase = since_registration & (F.col("amount") > 0)
    basket = F.when(is_purchase, F.col("amount").cast("double"))
    age_at_purchase = F.when(is_purchase, F.col("day_offset")).otherwise(0)
    aggregations = {
        "paid_usd": total_where(since_registration),
        "purchases": F.count(basket),
        "last_purchase": F.max(age_at_purchase),
        "age_sum": F.sum(age_at_purchase),
        "bought_at_once": F.count_if(is_purchase & (age_at_purchase == 0)),
        "observed_days": day_offset(F.lit(as_of_date)),
        "basket_sum": F.coalesce(F.sum(basket), F.lit(0.0)),
        "log_mean": F.avg(F.ln(basket)),
        "log_variance": F.var_samp(F.ln(basket)),
    }
    cohort = filter_registered_users(users, before=before).select("user_id", "reg_date")
    return aggregate_per_user(
        cohort,
        counted_payments(payments, rules, before=before),
        aggregations,
        how="left",
    )


def fit_basket_model(histories: DataFrame, min_variance: float = 0.01) -> BasketModel:
    """Fit a `BasketModel` using the method of moments."""
    buyers = histories.where(F.col("purchases") > 0)
    moments = buyers.agg(
        F.avg(F.col("basket_sum") / F.col("purchases")),
        F.avg("log_variance"),
        F.var_samp("log_mean"),
        F.avg(1 / F.col("purchases")),
    )
    mean_usd, within_var, var_of_means, mean_inverse_count = (
        value or 0.0 for value in moments.first()
    )
    between_var = var_of_means - within_var * mean_inverse_count
    return BasketModel(
        mean_usd, max(within_var, min_variance), max(between_var, min_variance)
    )


def _zero_inflated_lognormal_quantile(
    q: float, nonzero_prob: Column, mean: Column, second_moment: Column
) -> Column:
    """Return quantile `q` of a zero-inflated log-normal distribution.

    The value is log-normal with the given moments with probability `nonzero_prob`, and otherwise 0.
    """
    conditional_q = (q - (1 - nonzero_prob)) / nonzero_prob
    # Tukey's approximation of the standard normal quantile.
    z_score = 4.91 * (F.pow(conditional_q, 0.14) - F.pow(1 - conditional_q, 0.14))
    log_variance = F.ln(second_moment / (mean * mean))
    value = mean * F.exp(z_score * F.sqrt(log_variance) - log_variance / 2)
    return F.when((nonzero_prob > 1 - q) & (mean > 0), value).otherwise(0.0)


def predict_lifetime_values(
    users: DataFrame,
    payments: DataFrame,
    as_of_date: date,
    horizon_days: int = 730,
    confidence: float = 0.9,
    rules: Rules = RULES,
) -> DataFrame:
    """Predict each user's `lifetime_usd`: revenue to date plus that expected over `horizon_days`.

    `lower_usd` and `upper_usd` form an approximate prediction interval at the given confidence.
    The interval always includes the estimate, even for a user who is very unlikely to buy again.
    `purchase_rate` is per day while active, and `basket_usd` is the user's mean basket value
    shrunk towards the population mean. `counted_through` is the last day the prediction covers.
    """
    histories = checkpoint(build_purchase_histories(users, payments, as_of_date, rules))
    purchase_model = fit_purchase_model(histories)
    basket_model = fit_basket_model(histories)
    fitted_columns = {
        "purchase_rate": purchase_model.purchase_rate(),
        "active_probability": purchase_model.active_probability(),
        "basket_usd": basket_model.basket(),
    }
    # The forecast runs in Python, so compute it once per distinct history rather than per user.
    join_keys = ["purchases", "observed_days"]
    forecast = predict_purchases(purchase_model, horizon_days)
    forecast_lookup = (
        histories.select(join_keys).distinct().withColumn("future", forecast)
    )

    purchase_prob = F.col("active_probability") * F.col("future.any")
    mean, second_moment = basket_model.revenue_moments(F.col("future"))
    paid = F.col("paid_usd")
    expected = purchase_prob * mean
    tail_prob = (1 - confidence) / 2
    lower, upper = (
        _zero_inflated_lognormal_quantile(q, purchase_prob, mean, second_moment)
        for q in (tail_prob, 1 - tail_prob)
    )
    return (
        join_lookup(histories, forecast_lookup, join_keys)
        .withColumns(fitted_columns)
        .select(
            "user_id",
            "paid_usd",
            *fitted_columns,
            (paid + expected).alias("lifetime_usd"),
            (paid + F.least(lower, expected)).alias("lower_usd"),
            (paid + F.greatest(upper, expected)).alias("upper_usd"),
            F.lit(as_of_date + timedelta(days=horizon_days)).alias("counted_through"),
        )
    )
