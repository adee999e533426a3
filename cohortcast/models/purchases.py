"""Model purchase frequency and churn from purchase histories of any length.

This is the modified beta-geometric / negative binomial (MBG/NBD) model of Batislam, Denizel and
Filiztekin (2007): a user buys at a gamma-distributed rate, and churns permanently with a
beta-distributed probability at registration and after each purchase. There are two extensions: a
higher purchase rate on the registration day, and a rate that decays with account age. Both only
rescale the model's time axis.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.workspace import checkpoint

HISTORY_COLUMNS = (
    "purchases",
    "last_purchase",
    "observed_days",
    "age_sum",
    "bought_at_once",
)
STEP_SIZES = (2, 1, 0.5, 0.1)
# Convergence tolerance: stop when a step improves the total log-likelihood by less than this.
MIN_LIKELIHOOD_GAIN = 0.01
# Step in log-parameter space for central-difference gradients.
FINITE_DIFFERENCE_STEP = 1e-5

Days = TypeVar("Days", Column, np.ndarray)


class PurchaseModel(NamedTuple):
    """Daily rates are Gamma(`shape`, `days`), and churn probabilities are Beta(`leave`, `stay`).

    The registration day counts as `welcome` days of exposure, after which the rate halves every
    `half_life` days. The defaults are the initial values for fitting.
    """

    shape: float = 1.0
    days: float = 10.0
    leave: float = 1.0
    stay: float = 3.0
    welcome: float = 1.0
    half_life: float = 365.0

    def pace(self, age_days: Days) -> Days:
        """Return the fraction of the initial purchase rate remaining at `age_days`."""
        return 0.5 ** (age_days / self.half_life)

    def exposure(self, age_days: Days) -> Days:
        """Return the gamma posterior's rate parameter: `days` plus the effective elapsed time."""
        return (
            self.days
            + self.welcome
            + (1 - self.pace(age_days)) * self.half_life / math.log(2)
        )

    def purchase_rate(self) -> Column:
        """Return a user's current expected purchases per day, given that they are still active."""
        age = F.col("observed_days")
        return (self.shape + F.col("purchases")) / self.exposure(age) * self.pace(age)

    def active_probability(self) -> Column:
        """Return the probability of being active, which falls with time since the last purchase."""
        purchases = F.col("purchases")
        exposure_ratio = self.exposure(F.col("observed_days")) / self.exposure(
            F.col("last_purchase")
        )
        churn_odds = self.leave / (self.stay + purchases)
        return 1 / (1 + churn_odds * F.pow(exposure_ratio, self.shape + purchases))


def _log_likelihoods(model: PurchaseModel, groups: np.recarray) -> np.ndarray:
    purchases = groups.purchases
    k = np.arange(purchases.max())
    purchase_factors = (
        (model.shape + k) * (model.stay + k) / (model.leave + model.stay + k)
    )
    active_term, churned_term = (
        -(model.shape + purchases) * np.log(model.exposure(age))
        for age in (groups.observed_days, groups.last_purchase)
    )
    return (
        np.append(0, np.cumsum(np.log(purchase_factors)))[purchases]
        + model.shape * np.log(model.days)
        - np.log(model.leave + model.stay + purchases)
        + groups.bought_at_once * np.log(model.welcome)
        - groups.age_sum * math.log(2) / model.half_life
        + np.logaddexp(
            np.log(model.stay + purchases) + active_term,
            np.log(model.leave) + churned_term,
        )
    )


def _aggregate_likelihood_stats(
    groups: DataFrame, candidates: list[np.ndarray]
) -> np.ndarray:
    """Sum likelihood statistics over all users for each log-parameter candidate in one Spark job.

    Returns one matrix per candidate. The first row holds the log-likelihood and its gradient, and
    the remaining rows hold the summed outer products of the per-user gradients.
    """
    size = len(PurchaseModel()) + 1

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, sums = batch.to_records(index=False), np.zeros(
                (len(candidates), size, size)
            )
            for log_params, candidate_sums in zip(candidates, sums, strict=True):
                deltas = np.eye(len(log_params)) * FINITE_DIFFERENCE_STEP
                param_sets = np.exp(
                    [log_params, *(log_params + deltas), *(log_params - deltas)]
                )
                log_liks = np.array(
                    [
                        _log_likelihoods(PurchaseModel(*params), rows)
                        for params in param_sets
                    ]
                )
                gradients = (log_liks[1:size] - log_liks[size:]) / (
                    2 * FINITE_DIFFERENCE_STEP
                )
                candidate_sums[0] = np.vstack([log_liks[0], gradients]) @ rows.n_users
                candidate_sums[1:, 1:] = (gradients * rows.n_users) @ gradients.T
            yield pd.DataFrame({"cell": np.arange(sums.size), "value": sums.ravel()})

    entries = (
        groups.mapInPandas(compute_partial_sums, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    return np.array([value for _, value in sorted(entries.collect())]).reshape(
        -1, size, size
    )


def fit_purchase_model(
    histories: DataFrame, max_iterations: int = 200
) -> PurchaseModel:
    """Fit a `PurchaseModel` by maximum likelihood with the Berndt-Hall-Hall-Hausman algorithm.

    Spark sums the log-likelihood and its gradient over the exact histories, for several step sizes
    at once. A weak prior on the log parameters keeps them finite for degenerate data.
    """
    groups = checkpoint(
        histories.groupBy(*HISTORY_COLUMNS).agg(F.count("*").alias("n_users"))
    )
    if groups.isEmpty():
        return PurchaseModel()
    log_params = prior_mean = np.log(PurchaseModel())
    candidates = [prior_mean]
    best_log_posterior = -math.inf
    for _ in range(max_iterations):
        stats = _aggregate_likelihood_stats(groups, candidates)
        log_posteriors = (
            stats[:, 0, 0] - ((candidates - prior_mean) ** 2).sum(axis=1) / 2
        )
        best_idx = np.nanargmax(log_posteriors)
        if log_posteriors[best_idx] < best_log_posterior + MIN_LIKELIHOOD_GAIN:
            break
        log_params, best_log_posterior = candidates[best_idx], log_posteriors[best_idx]
        information = stats[best_idx, 1:, 1:] + np.eye(len(prior_mean))
        step = np.linalg.solve(
            information, stats[best_idx, 0, 1:] - (log_params - prior_mean)
        )
        step /= max(1.0, np.abs(step).max())
        candidates = [log_params + step * step_size for step_size in STEP_SIZES]
    return PurchaseModel(*np.exp(log_params).tolist())


def predict_purchases(model: PurchaseModel, horizon_days: int) -> Column:
    """Predict a user's purchase count over `horizon_days`, given that they are still active.

    Returns a struct of `any` (probability of a purchase), `mean` and `square` (second moment).
    There are at least k purchases if the purchase process yields at least k (negative binomial)
    and the user survives the first k - 1 (beta-geometric). There is at most one purchase per day.
    """
    shape = model.shape
    churn_alpha = model.leave
    churn_beta = model.stay

    @F.pandas_udf("any double, mean double, square double")
    def moments(purchases: pd.Series, future_share: pd.Series) -> pd.DataFrame:
        n_past = purchases.to_numpy()[:, None]
        k = np.arange(horizon_days)
        p = future_share.to_numpy()[:, None].clip(min=1e-12)
        log_ratios = np.log((shape + n_past + k) / (k + 1) * p)
        pmf = np.exp(
            (shape + n_past) * np.log1p(-p) + np.cumsum(log_ratios, axis=1) - log_ratios
        )
        nbd_tail = np.clip(1 - np.cumsum(pmf, axis=1), 1e-12, 1)
        retention = (churn_beta + n_past + 1 + k) / (
            churn_alpha + churn_beta + n_past + 1 + k
        )
        tail_probs = nbd_tail * np.cumprod(retention, axis=1) / retention
        return pd.DataFrame(
            {
                "any": tail_probs[:, 0],
                "mean": tail_probs.sum(axis=1),
                "square": tail_probs @ (2 * k + 1),
            }
        )

    age = F.col("observed_days")
    return moments(
        "purchases", 1 - model.exposure(age) / model.exposure(age + horizon_days)
    )
