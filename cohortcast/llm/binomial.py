"""Exact binomial tails and confidence bounds as column expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

BISECTIONS = 50
LARGEST_LONG_FACTORIAL = 20


def clopper_pearson_upper_bound(
    failures: Column, trials: Column, alpha: Column
) -> Column:
    """Return the Clopper-Pearson upper bound: the rate at which P(X <= `failures`) is `alpha`.

    `alpha` must be below 0.5. The bound is 1 if every trial failed or there were no trials.
    """

    def bisect_interval(interval: Column, _: Column) -> Column:
        low, high = interval[0], interval[1]
        middle = (low + high) / 2
        is_above = binomial_cdf(failures, trials, middle) > alpha
        return F.when(is_above, F.array(middle, high)).otherwise(F.array(low, middle))

    initial = F.array(failures / trials, F.lit(1.0))
    bounds = F.aggregate(
        F.sequence(F.lit(1), F.lit(BISECTIONS)), initial, bisect_interval
    )
    return F.when(failures < trials, bounds[1]).otherwise(1.0)


def binomial_cdf(k: Column, n: Column, rate: Column) -> Column:
    """Return the probability of at most `k` failures in `n` trials, for `rate` from `k / n` to 1.

    Terms are summed from `k` downwards, each derived from the previous one. After `10 * sqrt(k)`
    terms, the remainder is below double precision.
    """
    log_coefficient = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
    pmf_at_k = F.exp(log_coefficient + k * F.log(rate) + (n - k) * F.log1p(-rate))

    def add_term(acc: Column, i: Column) -> Column:
        term = acc[0] * i / (n - i + 1) * (1 - rate) / rate
        return F.array(term, acc[1] + term)

    indices = F.sequence(k, F.greatest(k - 50 - F.ceil(10 * F.sqrt(k)), F.lit(0)))
    return F.aggregate(indices, F.array(pmf_at_k, pmf_at_k), add_term)[1]


def _log_factorial(n: Column) -> Column:
    """Compute log(n!), using Stirling's series where it is accurate to double precision."""
    x = n.cast("double")
    series = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - 1 / (1680 * x**7)
    approx = x * F.log(x) - x + F.log(2 * math.pi * x) / 2 + series
    return F.when(
        n <= LARGEST_LONG_FACTORIAL, F.log(F.factorial(n.cast("int")))
    ).otherwise(approx)
