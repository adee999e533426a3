"""Strict CSV parsing: each line is converted to a typed record exactly as written, or rejected.

Nothing is trimmed or inferred. A field may be enclosed in double quotes, with inner quotes doubled.
An unquoted empty field is null; a quoted empty field is the empty string.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cohortcast.schemas import FORECAST, LINES_SCHEMA, MONEY, TIMESTAMP_NTZ


class FieldFormat(NamedTuple):
    """Accepted text format for a data type; group 1 of `pattern` captures the value to cast."""

    pattern: str
    reject_reason: str


# Matches one field and its trailing comma, anchored to the previous match. Possessive quantifiers
# avoid backtracking and stack overflow on long fields.
FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'

DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
# A time zone suffix may follow the time. It is discarded without converting the timestamp.
TIMEZONE_PATTERN = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"

# Ordered by reject reason precedence.
FIELD_FORMATS = {
    MONEY: FieldFormat(r"(-?[0-9]{1,16}(?:\.[0-9]{1,2})?)", "number"),
    FORECAST: FieldFormat(r"(NaN|-?Infinity|-?[0-9]+(?:\.[0-9]+)?)", "number"),
    TIMESTAMP_NTZ: FieldFormat(
        rf"({DAY}(?:\z|{TIME_PATTERN})){TIMEZONE_PATTERN}?", "time"
    ),
}


def _split(line: Column) -> Column:
    """Return the leading well-formed fields, still quoted. Most lines need only a plain split."""
    matched_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), matched_fields).otherwise(F.split(line, ","))


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).when(field != "", field)


def _cast_field(field: StructField) -> Column:
    """Cast a field to its declared type, returning null if it is null or malformed."""
    raw_value = F.col(f"text.{field.name}")
    if field.dataType not in FIELD_FORMATS:
        return raw_value
    pattern = rf"\A{FIELD_FORMATS[field.dataType].pattern}\z"
    return F.regexp_extract(raw_value, pattern, 1).try_cast(field.dataType)


def _reject_reason(schema: StructType) -> Column:
    reason = F.when(F.col("skipped"), None).when(~F.col("well_formed"), "shape")
    for data_type, field_format in FIELD_FORMATS.items():
        for name in [field.name for field in schema if field.dataType == data_type]:
            is_malformed = F.isnotnull(f"text.{name}") & F.isnull(name)
            reason = reason.when(is_malformed, field_format.reject_reason)
    return reason


def is_accepted() -> Column:
    """Return a predicate for `parse_lines` rows that were neither skipped nor rejected."""
    return ~F.col("skipped") & F.isnull("reject_reason")


def parse_lines(
    lines_df: DataFrame, schema: StructType, key_col: str | None = None
) -> DataFrame:
    """Parse lines, adding `skipped`, `reject_reason` and `schema` fields (null unless accepted).

    Null, empty and header lines are skipped. The reject reason is the first that applies:
    `shape` (malformed quoting or the wrong number of fields), `number`, `time`, or `key`
    (the `key_col` field is null).
    """
    line = F.col("line")
    unquoted_fields = [
        _unquote(F.get("fields", index)).alias(name)
        for index, name in enumerate(schema.names)
    ]
    reason = _reject_reason(schema)
    if key_col:
        reason = reason.when(F.isnull(key_col), "key")
    parsed_df = (
        lines_df.withColumn("fields", _split(line))
        .withColumns(
            {
                "skipped": line.isNull() | line.isin("", ",".join(schema.names)),
                "well_formed": (F.size("fields") == len(schema))
                & (F.array_join("fields", ",") == line),
                "text": F.struct(*unquoted_fields),
            }
        )
        .withColumns({field.name: _cast_field(field) for field in schema})
        .withColumn("reject_reason", reason)
    )
    record_cols = [
        F.when(is_accepted(), F.col(name)).alias(name) for name in schema.names
    ]
    return parsed_df.select(
        *LINES_SCHEMA.names, "skipped", "reject_reason", *record_cols
    )
