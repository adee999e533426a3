"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from cohortcast.catalog import expand_sql_fragments


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Expand the shared fragments in `sql` and run it against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(expand_sql_fragments(sql)).to_arrow_table()


def run_fitting_query(sql: str, data_dir: str | Path) -> list[dict]:
    """Run `sql` against the CTEs of the `fitting` fragment and return the rows as dicts."""
    return run_sql("WITH {fitting} " + sql, data_dir).to_pylist()


def _sort_rows(table: pa.Table) -> list[tuple]:
    """Sort rows with float columns moved last, so rounding differences don't affect the order."""
    ordered_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    columns = [table[field.name].to_pylist() for field in ordered_fields]
    return sorted(zip(*columns, strict=True), key=repr)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str | Path) -> None:
    """Assert that column names, types and rows match the result of `sql`, ignoring row order."""
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert [str(dtype).split("<")[0] for dtype in actual.schema.types] == [
        str(dtype).split("<")[0] for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sort_rows(actual), _sort_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
