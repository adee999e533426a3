"""Select user cohorts by registration time and map them to the months fitted on their revenue."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.times import month_start, timestamp_ntz_literal
from cohortcast.periods import cohort_window, month_of, shift_month
from cohortcast.rules import RULES, Rules


def with_registration(users: DataFrame) -> DataFrame:
    """Add `reg_date` and `reg_month`, both null when `registered_at` is null."""
    reg_date = F.col("registered_at").cast("date")
    return users.withColumns({"reg_date": reg_date, "reg_month": month_start(reg_date)})


def with_signup_time(users: DataFrame) -> DataFrame:
    """Add two more attributes to segment by: the `weekday` and `day_quarter` of registration."""
    day_quarter = F.floor(F.hour("registered_at") / 6)
    return users.withColumns(
        {"weekday": F.weekday("registered_at"), "day_quarter": day_quarter}
    )


def filter_registered_users(
    users: DataFrame, since: date | None = None, before: date | None = None
) -> DataFrame:
    """Return users known to have registered in `[since, before)`, with `reg_date` and `reg_month`."""
    users = users.where(F.col("registered_at").isNotNull())
    if since:
        users = users.where(F.col("registered_at") >= timestamp_ntz_literal(since))
    if before:
        users = users.where(F.col("registered_at") < timestamp_ntz_literal(before))
    return with_registration(users)


def mature_cohort(users: DataFrame, kpi_dt: date, rules: Rules = RULES) -> DataFrame:
    """Return the cohort used to fit the month of `kpi_dt`."""
    return filter_registered_users(users, *cohort_window(kpi_dt, rules))


def filter_new_users(users: DataFrame, kpi_dt: date) -> DataFrame:
    """Return users registered in the month of `kpi_dt`, to whom its coefficients apply."""
    return filter_registered_users(users, month_of(kpi_dt), shift_month(kpi_dt, 1))


def select_cohort_columns(cohort: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Select each user's ID, the given `attributes`, and the registration date and month."""
    return cohort.select("user_id", *attributes, "reg_date", "reg_month")


def cohort_lags(rules: Rules = RULES) -> range:
    """Return the month offsets from registration to the fits using a cohort (default: 4 and 5)."""
    oldest, newest = rules.cohort_months
    return range(newest + 1, oldest + 1)


def explode_fit_months(
    df: DataFrame, months: Sequence[date], rules: Rules = RULES
) -> DataFrame:
    """Explode each row into one per `kpi_dt` in `months` whose cohort includes its `reg_month`."""
    fit_months = [F.add_months("reg_month", lag) for lag in cohort_lags(rules)]
    return df.withColumn("kpi_dt", F.explode(F.array(*fit_months))).where(
        F.col("kpi_dt").isin(*months)
    )
