"""Exact money arithmetic. Every value is rounded once, half away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortcast.schemas import COEFFICIENT, MONEY, MONEY_TOTAL


def or_zero(amount: Column | str) -> Column:
    """Cast an amount to `MONEY_TOTAL`, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL)


def total(amount: Column | str) -> Column:
    """Sum a group's amounts, returning 0 if there are none."""
    return or_zero(F.sum(amount))


def total_where(condition: Column, amount: str = "amount") -> Column:
    """Sum a group's amounts over rows matching `condition`, returning 0 if there are none."""
    return total(F.when(condition, F.col(amount)))


def cents(amount: str) -> Column:
    """Convert an amount to whole cents as a double, which is fast and exact up to 2**53."""
    return F.rint(F.col(amount).cast("double") * 100)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def growth(target: str = "rev_3m", base: str = "rev_1m") -> Column:
    """Return `target / base - 1` unrounded, or null if `base` is 0."""
    return ratio(F.col(target), F.col(base)) - 1


def growth_coefficient(target: str = "rev_3m", base: str = "rev_1m") -> Column:
    """Return `target / base - 1` rounded to four decimal places, or null if `base` is 0.

    Spark rounds high-precision decimal division to six places, and double rounding can be off
    by one in the fourth. To avoid this, the quotient is first truncated exactly to five places.
    """
    divisor = F.nullif(F.col(base).cast(MONEY_TOTAL), F.lit(0))
    scaled = (F.col(target).cast(MONEY_TOTAL) - divisor) * 100_000
    truncated = (scaled - scaled % divisor) / divisor / 100_000
    return F.round(truncated, 4).try_cast(COEFFICIENT)


def exact_forecast(forecast: str = "forecast_1m_usd") -> Column:
    """Cast a forecast to six decimal places; null if it is NaN or at least 1e12 in magnitude."""
    return F.col(forecast).try_cast("decimal(18,6)")


def to_cents(amount: Column) -> Column:
    """Round a decimal to two places, returning null if it overflows `MONEY`."""
    return F.round(amount, 2).try_cast(MONEY)


def apply_growth(amount: Column, coefficient: str = "coeff_1m_to_3m") -> Column:
    """Project a decimal first-month amount to three months using the growth coefficient."""
    return to_cents(amount * (1 + F.col(coefficient)))


def projection() -> Column:
    """Compute the three-month projection from `forecast_1m_usd` and `coeff_1m_to_3m`."""
    return apply_growth(exact_forecast())
