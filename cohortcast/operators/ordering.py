"""Global row numbering without a single-partition sort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.workspace import checkpoint

# `monotonically_increasing_id` stores the row number in these low bits, below the partition id.
ROW_NUMBER_BITS = 33


def with_position(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add `position`, the 1-based global row number, and `n_positions`, the total row count.

    Rows are range-partitioned, sorted and numbered within each partition. A broadcast table of
    per-partition offsets then converts those numbers to global positions.
    """
    row_id = F.monotonically_increasing_id()
    ordered = checkpoint(df.orderBy(*order_by).withColumn("serial", row_id)).withColumn(
        "range", F.shiftright("serial", ROW_NUMBER_BITS)
    )
    stats = ordered.groupBy("range").agg(
        F.count("*").alias("size"), F.max("serial").alias("last")
    )
    running_window = Window.orderBy("range")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = stats.select(
        "range",
        (F.sum("size").over(running_window) - F.col("last")).alias("shift"),
        F.sum("size").over(full_window).alias("n_positions"),
    )
    return (
        ordered.join(F.broadcast(offsets), "range")
        .withColumn("position", F.col("serial") + F.col("shift"))
        .drop("range", "serial", "shift")
    )
