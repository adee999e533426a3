"""Date arithmetic for job parameters and the default reporting period for named queries."""

from datetime import UTC, date, datetime, timedelta

from cohortcast.rules import RULES, Rules


def month_of(day: date) -> date:
    """Return the first day of the month containing `day`."""
    return date(day.year, day.month, 1)


def shift_month(day: date, months: int) -> date:
    """Add `months` to `day` and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def month_range(start: date, end: date) -> list[date]:
    """Return the first day of each month from the month of `start` through the month of `end`."""
    count = (end.year - start.year) * 12 + end.month - start.month + 1
    if count < 1:
        raise ValueError(f"the month of {start} is after the month of {end}")
    return [shift_month(start, offset) for offset in range(count)]


def trailing_months(end: date, count: int) -> list[date]:
    """Return the start dates of the `count` months through the month of `end`, oldest first."""
    return month_range(shift_month(end, 1 - count), end)


def month_ends(end: date, count: int) -> list[date]:
    """Return the end dates of the `count` months through the month of `end`, oldest first."""
    return [
        shift_month(month, 1) - timedelta(days=1)
        for month in trailing_months(end, count)
    ]


def cohort_window(kpi_dt: date, rules: Rules = RULES) -> tuple[date, date]:
    """Return the half-open registration date range used to fit the month of `kpi_dt`."""
    start_lookback, end_lookback = rules.cohort_months
    return shift_month(kpi_dt, -start_lookback), shift_month(kpi_dt, -end_lookback)


def maturity_cutoff(last_day: date, horizon_day: int) -> date:
    """Return the first registration month not fully mature at `horizon_day` as of `last_day`."""
    return month_of(last_day - timedelta(days=horizon_day - 1))


def as_utc(moment: date) -> datetime:
    """Convert `moment` to UTC, treating naive datetimes as UTC and dates as midnight."""
    if not isinstance(moment, datetime):
        moment = datetime(moment.year, moment.month, moment.day)
    return (
        moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment.astimezone(UTC)
    )


def now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(UTC)


# Default reporting period for named queries: the June 2026 month-end close.
AS_OF = datetime(2026, 7, 1, tzinfo=UTC)
LAST_DAY = date(2026, 6, 30)
KPI_MONTH = date(2026, 6, 1)
