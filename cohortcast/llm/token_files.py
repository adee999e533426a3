"""Write and read a corpus as a single stream of token ids stored in compressed planes.

The output folder contains `shards/`, in the format described in `planes.py`, and `manifest/`, a
Parquet table with one row per file and its `start` offset in the stream. Each task attempt writes
uniquely named files. The manifest is written last and lists only the attempts that Spark accepts,
so a lost executor can at worst leave an orphaned file.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortcast.files import FileSystemClient
from cohortcast.frames import get_shuffle_partitions
from cohortcast.llm.batches import slice_text_batches
from cohortcast.llm.planes import ShardLayout, ShardReader, ShardWriter
from cohortcast.llm.scratch import ScratchSpace
from cohortcast.llm.text import text_or_empty
from cohortcast.llm.tokens import TOKEN_ID_DTYPE, encoder_of, broadcast_tokenizer

SHARDS_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_documents long, n_ids long"
)
BYTE_PLANE_LAYOUT = ShardLayout()
DOCUMENTS_PER_SHARD = 1 << 19


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    layout: ShardLayout = BYTE_PLANE_LAYOUT,
    shard_ids: int = 1 << 27,
) -> None:
    """Write each document's token ids, terminated by `end_id`, in ascending `doc_id` order.

    `folder` must be new or empty, on a file system accessible to both Spark and Arrow. Files roll
    over at a document boundary soon after `shard_ids` tokens. Null text is treated as empty. Every
    row is written: null ids sort first, and rows with duplicate ids are ordered by text. Other
    columns are ignored, and empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    if any(FileSystemClient(spark, folder).names_descending(folder)):
        raise FileExistsError(f"{folder} is not empty")
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    write_partition = partial(
        _write, _resolve_shard_uri(spark, folder), tokenizer, end_id, layout, shard_ids
    )
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    # A text prefix lets a skewed id span partitions while keeping the range bounds small.
    partitioned = texts.repartitionByRange("doc_id", F.substring("text", 1, 32))
    sorted_texts = partitioned.sortWithinPartitions("doc_id", "text")
    with ScratchSpace() as scratch:
        shards = scratch.keep(sorted_texts.mapInArrow(write_partition, SHARDS_SCHEMA))
        end_offset = F.sum("n_ids").over(Window.orderBy("file"))
        shards.withColumn("start", end_offset - F.col("n_ids")).write.parquet(
            f"{folder}/manifest"
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored `doc_id` with its `start` offset in the stream, `n_tokens` and `ids`.

    `ids` holds little-endian 32-bit integers. A truncated or corrupted file fails the read.
    """
    shards = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    return shards.repartition(get_shuffle_partitions(shards), "file").mapInArrow(
        partial(_read, _resolve_shard_uri(spark, folder)),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _resolve_shard_uri(spark: SparkSession, folder: str) -> str:
    """Return the Arrow-compatible shard folder URI, qualified with Spark's default file system."""
    return re.sub(
        "^s3a:", "s3:", FileSystemClient(spark, folder).uri(f"{folder}/shards")
    )


def _write(
    address: str,
    tokenizer: Broadcast,
    end_id: int,
    layout: ShardLayout,
    shard_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(address)
    fs.create_dir(folder)
    slices = slice_text_batches(batches)
    for shard_index, first_batch in enumerate(slices):
        file_name = f"{TaskContext.get().partitionId():08d}-{shard_index:06d}-{uuid4().hex}.planes"
        with fs.open_output_stream(f"{folder}/{file_name}") as sink:
            writer = ShardWriter(sink, layout)
            for batch in chain([first_batch], slices):
                token_ids = encoder_of(tokenizer.value).encode(batch["text"], end_id)
                writer.add(batch["doc_id"].to_pylist(), token_ids)
                if (
                    writer.n_ids >= shard_ids
                    or len(writer.doc_ids) >= DOCUMENTS_PER_SHARD
                ):
                    break
            writer.finish()
        yield pa.record_batch(
            {
                "file": [file_name],
                "first_doc_id": pa.array(writer.doc_ids[:1], pa.int64()),
                "last_doc_id": pa.array(writer.doc_ids[-1:], pa.int64()),
                "n_documents": [len(writer.doc_ids)],
                "n_ids": [writer.n_ids],
            }
        )


def _read(address: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(address)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{folder}/{entry['file']}") as source:
            reader = ShardReader(source)
            for doc_indices, token_ids in reader.documents():
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(reader.doc_ids[doc_indices], pa.int64()),
                        "start": entry["start"] + reader.offsets[doc_indices],
                        "n_tokens": token_ids.lengths,
                        "ids": token_ids.as_binary(TOKEN_ID_DTYPE),
                    }
                )
