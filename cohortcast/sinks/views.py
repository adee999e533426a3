"""Catalog views that let SQL clients query versioned tables without this library."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from cohortcast.files import FileSystemClient


def create_or_replace_view(
    spark: SparkSession, view_name: str, folders: Sequence[str], schema: StructType
) -> None:
    """Create or update a view over the Parquet data in `folders` in one catalog operation."""
    columns = {
        _quote_identifier(column.name): column.dataType.simpleString()
        for column in schema
    }
    typed_nulls = ", ".join(
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in columns.items()
    )
    uris = [unquote(FileSystemClient(spark, folder).uri(folder)) for folder in folders]
    scans = [
        f"SELECT {', '.join(columns)} FROM parquet.{_quote_identifier(uri)}"
        for uri in uris
    ]
    query = " UNION ALL ".join([f"SELECT {typed_nulls} WHERE false", *scans])
    # Avoid CREATE OR REPLACE: it drops the view first, so concurrent readers could find it missing.
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(view_name) else 'CREATE'} VIEW {view_name} AS {query}"
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
