"""Fit one-month to three-month revenue growth coefficients per month and segment."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.frames import single_column_df, union_by_name
from cohortcast.functions.money import growth_coefficient
from cohortcast.operators.cohorts import explode_fit_months
from cohortcast.operators.cube import roll_up
from cohortcast.operators.revenue import cohort_buyers
from cohortcast.periods import month_of
from cohortcast.rules import ATTRIBUTES, RULES, Rules

TOTAL_COLUMNS = ("buyers", "rev_1m", "rev_3m")


def aggregate_buyer_cells(
    buyers: DataFrame, keys: Sequence[str] = ATTRIBUTES, **extra_measures: Column
) -> DataFrame:
    """Count `buyers` and sum `rev_1m`, `rev_3m` and `extra_measures`, grouped by `keys`."""
    return buyers.groupBy(*keys).agg(
        F.count("*").alias("buyers"),
        F.sum("rev_1m").alias("rev_1m"),
        F.sum("rev_3m").alias("rev_3m"),
        *[F.sum(expr).alias(name) for name, expr in extra_measures.items()],
    )


def segment_totals(
    buyers: DataFrame,
    attributes: Sequence[str] = ATTRIBUTES,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Roll up the `aggregate_buyer_cells` totals to every segment that has buyers."""
    return roll_up(
        aggregate_buyer_cells(buyers, [*group_cols, *attributes]),
        TOTAL_COLUMNS,
        attributes,
        group_cols,
    )


def cell_coefficients(
    cells: DataFrame,
    fit_column: str,
    fit_ids: Sequence,
    attributes: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Compute coefficients from `aggregate_buyer_cells` output, one fit per `fit_column` value.

    A coefficient is a ratio of sums and is never clamped. Each of `fit_ids` gets an all-users row
    even without buyers, to distinguish a month fitted on an empty cohort from one never fitted.
    """
    placeholders = single_column_df(cells.sparkSession, fit_column, fit_ids).withColumn(
        "buyers", F.lit(0)
    )
    return roll_up(
        union_by_name([cells, placeholders]), TOTAL_COLUMNS, attributes, [fit_column]
    ).select(
        fit_column, *attributes, growth_coefficient().alias("coeff_1m_to_3m"), "buyers"
    )


def monthly_coefficients(
    cells: DataFrame, months: Sequence[date], rules: Rules = RULES
) -> DataFrame:
    """Compute coefficients for `months` from buyer cells grouped by `reg_month` and attributes."""
    monthly_cells = explode_fit_months(cells, months, rules)
    return cell_coefficients(monthly_cells, "kpi_dt", months, rules.attributes)


def fit(
    users: DataFrame,
    payments: DataFrame,
    months: date | Iterable[date],
    rules: Rules = RULES,
) -> DataFrame:
    """Fit one or more months in a single pass. A month may be given as any date in it.

    Returns `kpi_dt`, the attributes, `coeff_1m_to_3m` and `buyers`.
    """
    months = sorted(
        {month_of(day) for day in ([months] if isinstance(months, date) else months)}
    )
    buyers = cohort_buyers(users, payments, months, rules)
    cells = aggregate_buyer_cells(buyers, ["reg_month", *rules.attributes])
    return monthly_coefficients(cells, months, rules)


def filter_reliable_segments(segments: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Return the segments with at least `rules.min_buyers` buyers."""
    return segments.where(F.col("buyers") >= rules.min_buyers)


def sort_for_report(coefficients: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Sort by month and attributes, so that every roll-up precedes its child segments."""
    return coefficients.orderBy("kpi_dt", *rules.attributes)


def compare_coefficient_tables(
    join_keys: Sequence[str], **tables: DataFrame
) -> DataFrame:
    """Full outer join two coefficient tables on `join_keys`, prefixing metrics with their keyword.

    Returns `<prefix>_coeff` for both tables, then `<prefix>_buyers`. A table's metrics are null
    for segments that it does not contain.
    """
    left, right = (
        df.withColumnsRenamed(
            {"coeff_1m_to_3m": f"{prefix}_coeff", "buyers": f"{prefix}_buyers"}
        )
        for prefix, df in tables.items()
    )
    metric_cols = [
        f"{prefix}_{metric}" for metric in ("coeff", "buyers") for prefix in tables
    ]
    joined = left.join(right, list(join_keys), "full")
    other_cols = [
        name for name in joined.columns if name not in (*join_keys, *metric_cols)
    ]
    return joined.select(*join_keys, *metric_cols, *other_cols)


def differs(left_prefix: str, right_prefix: str) -> Column:
    """Check whether the tables in `compare_coefficient_tables` differ on a segment (null-safe)."""
    return F.struct(f"{left_prefix}_coeff", f"{left_prefix}_buyers") != F.struct(
        f"{right_prefix}_coeff", f"{right_prefix}_buyers"
    )
