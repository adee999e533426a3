"""Read incoming CSV files as raw lines with columns `line_id`, `file_name` and `line`.

Files are read as text because Spark's CSV reader repairs malformed quoting instead of
rejecting it. `csv_records` parses the lines into typed rows.
"""

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortcast.files import FileSystemClient
from cohortcast.schemas import LINES_SCHEMA

LINE_IDS_PER_FILE = 10**12


def _relative_file_path(spark: SparkSession, folder: str) -> Column:
    """Return the file path relative to `folder`, so it is independent of the landing location."""
    depth = urlsplit(FileSystemClient(spark, folder).uri(folder)).path.count("/")
    path_pattern = rf"^[^/]*(?://[^/]*)?+(?:/[^/]+){{{depth}}}/(.*)"
    # Escape plus signs so URL decoding does not turn them into spaces.
    file_uri = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    relative_path = F.nullif(F.regexp_extract(file_uri, path_pattern, 1), F.lit(""))
    return F.url_decode(F.coalesce(relative_path, F.substring_index(file_uri, "/", -1)))


def read_lines(
    spark: SparkSession,
    folder: str,
    has_line_ids: bool = False,
    line_sep: str | None = None,
) -> DataFrame:
    """Read the lines of all files under `folder`; `file_name` is the relative path.

    `line_id` increases across files in name order, and its last twelve digits are the line
    number within the file. If `has_line_ids` is set, it is instead parsed from the tab-delimited
    sequence number that the producer prepends to each line. The line separator is LF, CR or
    CRLF unless `line_sep` is given.
    """
    text_df = spark.read.text(folder, lineSep=line_sep, recursiveFileLookup=True)
    file_name = _relative_file_path(spark, folder)
    if not has_line_ids:
        return _assign_line_numbers(text_df, file_name)
    parts = F.split("value", "\t", 2)
    return text_df.select(parts[0].cast("long"), file_name, parts[1]).toDF(
        *LINES_SCHEMA.names
    )


def _assign_line_numbers(text_df: DataFrame, file_name: Column) -> DataFrame:
    """Assign line IDs by numbering the rows in each file block and adding the block's offset."""
    lines_df = text_df.select(
        file_name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line"),
    )
    # The unpartitioned window is safe because its input has only one row per file block.
    file_index = F.dense_rank().over(Window.orderBy("file_name")) - 1
    cumulative_count = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    id_offset = file_index * LINE_IDS_PER_FILE + cumulative_count - F.col("count")
    offsets_df = (
        lines_df.groupBy("file_name", "block")
        .count()
        .withColumn("id_before", id_offset)
    )
    block_row_number = F.row_number().over(
        Window.partitionBy("file_name", "block").orderBy("serial")
    )
    return lines_df.join(offsets_df, ["file_name", "block"]).select(
        (F.col("id_before") + block_row_number).alias("line_id"), "file_name", "line"
    )


def read_lines_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
    line_sep: str | None = None,
) -> DataFrame:
    """Stream the lines of files arriving under `folder`. `line_id` is always null."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    text_df = reader.text(folder, lineSep=line_sep, recursiveFileLookup=True)
    null_line_id = F.lit(None).cast("long")
    file_name = _relative_file_path(spark, folder)
    return text_df.select(null_line_id, file_name, "value").toDF(*LINES_SCHEMA.names)
