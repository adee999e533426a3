"""Join helpers that handle skewed join keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.frames import get_slice_count
from cohortcast.workspace import checkpoint

MAX_BROADCAST_BYTES = 64 << 20


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Conservatively estimate the in-memory size of `df` from its length as JSON."""
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str = "user_id",
) -> DataFrame:
    """Join `df` to a lookup table that is usually small but unbounded in size.

    `lookup` is materialized eagerly to estimate its size. If small enough, it is broadcast to
    avoid shuffling `df`; otherwise the join is salted. `how` must be `inner` or `left`.
    """
    lookup = checkpoint(lookup)
    if estimate_size_in_bytes(lookup) <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup), list(keys), how)
    return join_salted(df, lookup, find_heavy_keys(df, keys), how, spread_by)


def find_heavy_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the skewed keys that exceed one slice of `df`, with their slice count as `salts`.

    There cannot be more heavy keys than slices, so the result is safe to broadcast.
    """
    key_counts = df.where(reduce(and_, map(F.isnotnull, keys))).groupBy(*keys).count()
    slice_size = key_counts.select(F.sum("count") / get_slice_count(df)).scalar()
    salt_counts = key_counts.select(
        *keys, F.ceil(F.col("count") / slice_size).alias("salts")
    )
    return F.broadcast(salt_counts.where(F.col("salts") > 1))


def join_salted(
    df: DataFrame, lookup: DataFrame, heavy_keys: DataFrame, how: str, spread_by: str
) -> DataFrame:
    """Shuffle join on the key columns of `heavy_keys`, salting those keys across tasks.

    For each heavy key, rows of `df` are salted by the hash of `spread_by` and rows of `lookup`
    are replicated for every salt. `heavy_keys` does not affect the result, so it may be computed
    from a table upstream of `df`.
    """
    keys = heavy_keys.drop("salts").columns
    n_salts = F.coalesce("salts", F.lit(1))
    salted = df.join(heavy_keys, keys, "left").withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), n_salts)
    )
    replicated = lookup.join(heavy_keys, keys, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted.drop("salts")
        .join(replicated.drop("salts"), [*keys, "salt"], how)
        .drop("salt")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {name: f"right_{name}" for name in keys}
    cond = reduce(
        and_, [F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()]
    )
    return left.join(right.withColumnsRenamed(aliases), cond, how).drop(
        *aliases.values()
    )
