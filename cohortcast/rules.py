"""Business rules for coefficient fitting and thresholds for data quality checks."""

from dataclasses import dataclass

# Segment attributes, most important first.
ATTRIBUTES = ("country", "age_group", "gender")


@dataclass(frozen=True)
class Rules:
    """Rules for fitting coefficients and deciding which are reliable enough to use.

    Attributes:
        status: The only payment status that counts as revenue.
        cohort_months: Start (inclusive) and end (exclusive) of the cohort's registration
            window, in months before the month being fitted.
        base_day: Last day of a user's first month; the registration day is day 0.
        target_day: Last day of a user's first three months.
        attributes: User columns that define a segment, most important first. Scoring must use
            the same attributes as fitting, in any order.
        min_buyers: Minimum number of buyers for a segment's coefficient to be reliable.
    """

    status: str = "completed"
    cohort_months: tuple[int, int] = (5, 3)
    base_day: int = 30
    target_day: int = 89
    attributes: tuple[str, ...] = ATTRIBUTES
    min_buyers: int = 100

    def __post_init__(self) -> None:
        if self.cohort_months[0] <= self.cohort_months[1]:
            raise ValueError(f"cohort_months {self.cohort_months} spans no month")
        if not 0 <= self.base_day <= self.target_day:
            raise ValueError("horizons must satisfy 0 <= base_day <= target_day")
        if not self.attributes or len(set(self.attributes)) < len(self.attributes):
            raise ValueError("attributes must be one or more distinct column names")


@dataclass(frozen=True)
class Limits:
    """Thresholds for data quality checks.

    Attributes:
        max_usd: Maximum plausible one-month forecast.
        stale_hours: Maximum age of the latest revision in a batch.
        min_rows: Minimum number of users in a batch.
    """

    max_usd: float = 100_000
    stale_hours: float = 26
    min_rows: int = 1


RULES = Rules()
DEFAULT_LIMITS = Limits()
