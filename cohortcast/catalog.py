"""Registry of named queries and the reference SQL that defines most of their expected results."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

QUERY_MODULES = (
    "plans.inputs",
    "plans.fitting",
    "plans.scoring",
    "plans.gate",
    "jobs.queries",
    "audits.queries",
    "reports.queries",
    "backtests.queries",
    "estimates.queries",
    "models.queries",
)
SQL_FRAGMENTS = Path(__file__).parent / "sql"


def public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in `module`, keyed by name. Imports are excluded."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def named_queries() -> dict[str, Query]:
    """Return all queries by name. Each takes a session, data directory and optional parameters."""
    modules = [import_module(f"cohortcast.{name}") for name in QUERY_MODULES]
    return {
        name: query
        for module in modules
        for name, query in public_functions(module).items()
    }


def load_reference_sql(query: Query) -> str | None:
    """Load the DuckDB SQL equivalent of `query` with default parameters, or None if it has none.

    The statement is stored in the `sql` directory next to the query's module. It favors
    readability over performance, and the tests compare the query's output against it.
    """
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return expand_sql_fragments(sql_path.read_text()) if sql_path.exists() else None


def expand_sql_fragments(sql: str) -> str:
    """Recursively replace each `{name}` placeholder with the shared SQL fragment of that name."""

    def load_fragment(placeholder: re.Match) -> str:
        return expand_sql_fragments(
            (SQL_FRAGMENTS / f"{placeholder[1]}.sql").read_text()
        )

    return re.sub(r"\{([a-z_]+)\}", load_fragment, sql)
