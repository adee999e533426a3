"""Materialize intermediate results as Parquet in the shared directory until the job ends."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from cohortcast.workspace import frozen

LOW_FOOTPRINT_CONF = {
    # Shuffle files are never reread once a step is materialized. Deleting them immediately limits
    # peak disk usage to the largest step rather than the sum of all steps.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch sent to Python has several copies in memory, all off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@contextmanager
def lean_step(spark: SparkSession) -> Iterator[None]:
    """Apply `LOW_FOOTPRINT_CONF` while materializing a result, then restore the session config."""
    with ExitStack() as stack:
        for key, value in LOW_FOOTPRINT_CONF.items():
            stack.callback(spark.conf.set, key, spark.conf.get(key))
            spark.conf.set(key, value)
        yield


class ScratchSpace(ExitStack):
    """Context manager for intermediate tables that survive executor loss and are deleted on exit."""

    def keep(self, df: DataFrame) -> DataFrame:
        """Eagerly materialize `df` and return a DataFrame backed by the stored result."""
        with lean_step(df.sparkSession):
            return self.enter_context(frozen(df))
