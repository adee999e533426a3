"""Helpers for joins on skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.frames import get_slice_count


def heavy_keys_from_counts(key_counts: DataFrame, *keys: str) -> DataFrame:
    """Return the keys to salt in `join_salted`, given a materialized table of `n_rows` per key.

    A key is heavy if it has more rows than an evenly sized partition. There cannot be more heavy
    keys than partitions, so the result is safe to broadcast.
    """
    total_rows = key_counts.agg(F.sum("n_rows")).first()[0] or 0
    partition_size = max(1, total_rows / get_slice_count(key_counts))
    heavy_keys = key_counts.where(F.col("n_rows") > partition_size)
    return F.broadcast(
        heavy_keys.select(
            *keys, F.ceil(F.col("n_rows") / partition_size).alias("salts")
        )
    )
