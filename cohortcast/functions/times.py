"""Time expressions, independent of the session time zone. Inputs are UTC wall-clock times."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortcast.periods import as_utc

EPOCH = date(1970, 1, 1)


def timestamp_ntz_literal(value: date) -> Column:
    """Return `value` as a UTC `timestamp_ntz` literal, comparable with the input time columns."""
    return F.lit(as_utc(value).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def timestamp_literal(value: date) -> Column:
    """Return `value` as a `timestamp` literal."""
    return F.lit(as_utc(value).isoformat()).cast("timestamp")


def to_utc_timestamp_ntz(ts: Column) -> Column:
    """Convert a `timestamp` to a `timestamp_ntz` in UTC."""
    return timestamp_ntz_literal(EPOCH) + F.unix_micros(ts) * F.expr(
        "INTERVAL 1 MICROSECOND"
    )


def month_start(ts: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(ts, "month")


def hour_start(ts: Column) -> Column:
    """Truncate a `timestamp_ntz` to the hour."""
    return ts.cast("date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(ts))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact signed seconds between two `timestamp_ntz` values."""
    return (end - start).cast("decimal(20,6)")


def hours_between(start: Column, end: Column) -> Column:
    """Return the signed fractional hours between two `timestamp_ntz` values."""
    return seconds_between(start, end).cast("double") / 3600


def epoch_seconds(ts: Column) -> Column:
    """Convert a `timestamp_ntz` to fractional seconds since the Unix epoch."""
    return seconds_between(timestamp_ntz_literal(EPOCH), ts).cast("double")


def time_bucket(ts: Column, seconds: int) -> Column:
    """Return the index of the `seconds`-wide bucket containing `ts`, for grouping nearby times."""
    return F.floor((ts - timestamp_ntz_literal(date.min)).cast("long") / seconds)


def day_offset(day: Column | str = "pay_date") -> Column:
    """Return the signed calendar days from `reg_date` to `day`, ignoring the time of day."""
    return F.datediff(day, "reg_date")


def in_horizon(last_day: int, first_day: int = 0) -> Column:
    """Return whether `day_offset` is between `first_day` and `last_day`, inclusive."""
    return F.col("day_offset").between(first_day, last_day)
