"""Text and document id helpers shared by the operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def split_words(text: Column) -> Column:
    """Split `text` into an array of words, preserving order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once even if `body` uses it in a loop."""
    return F.transform(F.array(value), body)[0]


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest `content_col` for each id.

    The duplicate check reads only the ids, so full rows are never shuffled if the ids are unique.
    """
    non_null = df.where(F.isnotnull(id_col))
    if non_null.groupBy(id_col).count().where(F.col("count") > 1).isEmpty():
        return non_null
    row = F.struct("*")
    deduplicated = non_null.groupBy(id_col).agg(
        F.max_by(row, F.struct(content_col, F.to_json(row))).alias("row")
    )
    return deduplicated.select("row.*")
