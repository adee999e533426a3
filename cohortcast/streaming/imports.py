"""Streaming ingestion of CSV files."""

from pyspark.sql import DataFrame

from cohortcast.jobs.imports import FeedStore
from cohortcast.streaming.job import StreamingJob


class FileImport(StreamingJob):
    """Ingests a stream of lines into `store`. This job must be the store's only writer.

    The checkpoint ensures each file is ingested once, and each micro-batch is recorded as one
    load under its batch ID.
    """

    def __init__(self, store: FeedStore):
        super().__init__(store.folder)
        self.store = store

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.record(batch_df, batch_id)
