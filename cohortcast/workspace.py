"""Checkpoints and snapshots of intermediate results that survive executor loss.

All data is stored under the shared folder configured by `spark.checkpoint.dir`.
"""

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cohortcast.files import FileSystemClient, OwnedFolder

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="cohortcast-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        folder = temp_dir.name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession) -> OwnedFolder:
    """Create a scratch folder under the shared folder."""
    parent = f"{get_shared_folder(spark)}/cohortcast"
    return FileSystemClient(spark, parent).new_folder(parent)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` so that it can be reused without recomputation."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def frozen(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a temporary Parquet snapshot of `rows`, deleting it on exit.

    Every step of a job then sees the same rows even if the source changes, and benefits from
    column pruning.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    try:
        rows.write.parquet(folder.path)
        yield spark.read.schema(rows.schema).parquet(folder.path)
    finally:
        folder.discard()
