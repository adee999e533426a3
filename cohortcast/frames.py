"""Helpers for creating, casting, unioning and partitioning DataFrames."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from cohortcast.functions.times import to_utc_timestamp_ntz
from cohortcast.schemas import TIMESTAMP, TIMESTAMP_NTZ

SLICES_PER_TASK = 8
TASKS_PER_GROUP = 500
ROWS_PER_TASK = 500_000


def conform_to_schema(
    rows: DataFrame, schema: StructType, defaults: Mapping[str, str] | None = None
) -> DataFrame:
    """Select, order and cast columns to match `schema` exactly.

    When casting to `timestamp_ntz`, strings lose their zone suffix and timestamps are read in UTC.
    A missing column raises `ValueError` unless `defaults` has a SQL expression for it.
    """
    defaults = defaults or {}
    source_types = {field.name: field.dataType for field in rows.schema}
    if list(source_types.items()) == [(field.name, field.dataType) for field in schema]:
        return rows
    missing = [
        name
        for name in schema.names
        if name not in source_types and name not in defaults
    ]
    if missing:
        raise ValueError(f"missing columns {missing}; found {list(source_types)}")

    def cast_column(name: str, data_type: DataType) -> Column | str:
        if source_types.get(name) == data_type:
            return name
        column = F.col(name) if name in source_types else F.expr(defaults[name])
        if (source_types.get(name), data_type) == (TIMESTAMP, TIMESTAMP_NTZ):
            return to_utc_timestamp_ntz(column).alias(name)
        return column.cast(data_type).alias(name)

    return rows.select([cast_column(field.name, field.dataType) for field in schema])


def from_values(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of parameter or log rows whose exact size the planner knows."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if not records:
        nulls = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        return spark.range(0).select(nulls).limit(0)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def single_column_df(spark: SparkSession, name: str, values: Iterable) -> DataFrame:
    """Create a single-column DataFrame of values that a report must include even without data."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(name)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Union `dfs`, storing the key of each row's source DataFrame in `label_col`."""
    return union_by_name(
        df.withColumn(label_col, F.lit(label)) for label, df in dfs.items()
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of `df`."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_slice_count(df: DataFrame) -> int:
    """Return the number of equal slices needed for a balanced shuffle: several per partition."""
    return SLICES_PER_TASK * get_shuffle_partitions(df)


def exceeds_core_capacity(df: DataFrame, n_rows: int) -> bool:
    """Return whether `n_rows` exceeds the capacity of one task per core."""
    return n_rows > ROWS_PER_TASK * df.sparkSession.sparkContext.defaultParallelism


def repartition_for_row_count(
    rows: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with `n_rows` to limit task size.

    Spark sizes tasks by compressed bytes, but a join or wide aggregate needs many times that memory.
    """
    if not exceeds_core_capacity(rows, n_rows):
        return rows.repartition(*keys)
    return rows.repartition(math.ceil(n_rows / ROWS_PER_TASK), *keys)


def group_by_task_range(rows: DataFrame) -> GroupedData:
    """Group `rows` by partition id range, as the first stage of merging sketches.

    A global aggregate would send every partition's sketch to a single task.
    """
    task_group = F.floor(F.spark_partition_id() / TASKS_PER_GROUP)
    return rows.withColumn("tasks", task_group).groupBy("tasks")
