"""Iterative proportional fitting (IPF), used for raking and for multiplicative growth factors.

The fit runs on aggregated cells, one per combination of attribute values, never on user-level
rows. It finds a factor for each attribute value such that the cells' `mass`, scaled by their
factors, sums to the target marginal total for every value of every attribute.
"""

from collections.abc import Mapping, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.frames import union_by_name, union_with_label
from cohortcast.functions.money import ratio, total_where
from cohortcast.operators.coefficients import aggregate_buyer_cells
from cohortcast.operators.cube import unpivot_attributes
from cohortcast.operators.joins import join_null_safe
from cohortcast.operators.revenue import is_buyer
from cohortcast.rules import RULES, Rules
from cohortcast.workspace import checkpoint, frozen

ATTRIBUTE_VALUE_KEY = ["attribute_name", "attribute_value"]


def _marginal_totals(
    cells: DataFrame, attributes: Sequence[str], **sum_columns: str
) -> DataFrame:
    """Sum cell columns per attribute value. `sum_columns` maps output names to input columns."""
    unpivoted = unpivot_attributes(cells, list(sum_columns.values()), attributes)
    return unpivoted.groupBy(ATTRIBUTE_VALUE_KEY).agg(
        *[F.sum(column).alias(name) for name, column in sum_columns.items()]
    )


def _with_weight(cells: DataFrame, factors: Mapping[str, DataFrame]) -> DataFrame:
    """Add `weight`, the product of the factors for each cell's attribute values."""
    cells = cells.withColumn("weight", F.lit(1.0))
    for attribute, factor_df in factors.items():
        cells = join_null_safe(
            cells, factor_df.select(attribute, "factor"), [attribute]
        )
        cells = cells.withColumn("weight", F.col("weight") * F.col("factor")).drop(
            "factor"
        )
    return cells


def _rescale_factors(
    cells: DataFrame, factors: Mapping[str, DataFrame], attribute: str
) -> DataFrame:
    """Rescale one attribute's factors to match its targets, holding the other factors fixed."""
    weighted = _with_weight(
        cells,
        {name: factor_df for name, factor_df in factors.items() if name != attribute},
    )
    old_factor = F.max("factor")
    target = F.max("target")
    mass = F.sum(F.col("mass") * F.col("weight"))
    new_factor = F.when(old_factor * mass != 0, target / mass).otherwise(old_factor)
    grouped = union_by_name([weighted, factors[attribute]]).groupBy(attribute)
    return grouped.agg(target.alias("target"), new_factor.alias("factor"))


def fit_factors(
    cells: DataFrame, targets: DataFrame, attributes: Sequence[str], sweeps: int
) -> dict[str, DataFrame]:
    """Run `sweeps` IPF iterations and return the `factor` of each value, keyed by attribute.

    Values missing from `targets` get a target of 0, and values with no mass keep their factor.
    Each step is a single aggregation over the cells. Its factors are materialized to Parquet,
    which truncates the lineage and gives Spark accurate sizes for choosing a join strategy.
    """
    with ExitStack() as stack:
        cells = stack.enter_context(
            frozen(cells.select(*attributes, F.col("mass").cast("double")))
        )
        attribute_values = unpivot_attributes(cells, [], attributes).distinct()
        attribute_values = join_null_safe(
            attribute_values, targets, ATTRIBUTE_VALUE_KEY, "left"
        )
        initial_columns = {
            "target": F.zeroifnull(F.col("target").cast("double")),
            "factor": F.lit(1.0),
        }
        attribute_values = stack.enter_context(
            frozen(attribute_values.withColumns(initial_columns))
        )
        factors = {
            name: attribute_values.where(F.col(ATTRIBUTE_VALUE_KEY[0]) == name).select(
                F.col(ATTRIBUTE_VALUE_KEY[1]).alias(name), *initial_columns
            )
            for name in attributes
        }
        for name in [] if cells.isEmpty() else list(attributes) * sweeps:
            factors[name] = stack.enter_context(
                frozen(_rescale_factors(cells, factors, name))
            )
        return {
            name: checkpoint(factor_df.select(name, "factor"))
            for name, factor_df in factors.items()
        }


def rake(
    cohort: DataFrame, target_users: DataFrame, sweeps: int = 25, rules: Rules = RULES
) -> DataFrame:
    """Rake `cohort` to the marginals of `target_users`; return the weights and weighted growth.

    `cohort` must contain every user, including non-buyers, with `rev_1m` and `rev_3m`.
    """
    attributes = rules.attributes
    revenue_columns = ["rev_1m", "rev_3m"]
    buyer_revenue = [
        total_where(is_buyer(), name).alias(name) for name in revenue_columns
    ]
    cells = checkpoint(
        cohort.groupBy(*attributes).agg(F.count("*").alias("mass"), *buyer_revenue)
    )
    targets = _marginal_totals(
        target_users.groupBy(*attributes).count(), attributes, target="count"
    )
    factors = fit_factors(cells, targets, attributes, sweeps)
    weighted = checkpoint(_with_weight(cells, factors))
    weighted_rev_1m, weighted_rev_3m = (
        F.sum(F.col("weight") * F.col(name)) for name in revenue_columns
    )
    coefficient = weighted.agg(ratio(weighted_rev_3m, weighted_rev_1m) - 1).first()[0]
    return weighted.select(
        *attributes,
        F.col("mass").alias("cohort_users"),
        F.col("weight").alias("user_weight"),
        F.lit(coefficient).cast("double").alias("raked_coeff"),
    )


def growth_factors(
    buyers: DataFrame, sweeps: int = 25, rules: Rules = RULES
) -> DataFrame:
    """Model growth as `base_coeff` times one `factor` for each of a buyer's attribute values.

    This also yields coefficients for combinations with few or no buyers. Revenue after the first
    month is floored at 0 because multiplicative factors cannot model a loss.
    """
    attributes = rules.attributes
    incremental_revenue = F.greatest(F.col("rev_3m") - F.col("rev_1m"), F.lit(0))
    cells = checkpoint(
        aggregate_buyer_cells(buyers, attributes, later=incremental_revenue)
    )
    base_coeff = F.lit(
        cells.agg(ratio(F.sum("later"), F.sum("rev_1m"))).first()[0]
    ).cast("double")
    marginals = _marginal_totals(cells, attributes, buyers="buyers", target="later")
    baseline_cells = cells.withColumn("mass", F.col("rev_1m") * base_coeff)
    fitted = fit_factors(baseline_cells, marginals, attributes, sweeps)
    factors = union_with_label(
        ATTRIBUTE_VALUE_KEY[0],
        {
            name: factor_df.toDF(ATTRIBUTE_VALUE_KEY[1], "factor")
            for name, factor_df in fitted.items()
        },
    )
    return join_null_safe(marginals, factors, ATTRIBUTE_VALUE_KEY).select(
        *ATTRIBUTE_VALUE_KEY, "buyers", "factor", base_coeff.alias("base_coeff")
    )
