"""DuckDB reference SQL for independently verifying the results of the built-in queries.

Each query's SQL is stored under the query's name in its package's ``sql`` directory. It reads the
monthly files as tables named after them, using the shared definitions in ``sources/trips.sql``.
"""

from collections.abc import Callable
from importlib import resources
from importlib.resources.abc import Traversable


def has_expected_sql(query: Callable) -> bool:
    """Return whether the query has reference SQL. Estimates and models can't be checked in SQL."""
    return "." in query.__module__ and _get_sql_file(query).is_file()


def get_expected_sql(query: Callable) -> str:
    """Return the complete reference SQL statement for a query function."""
    return build_layer_sql(_get_sql_file(query).read_text("utf-8"))


def build_layer_sql(select_sql: str) -> str:
    """Build a complete statement by prepending the shared definitions to a SELECT."""
    shared_sql = (
        resources.files("farehouse.sources").joinpath("trips.sql").read_text("utf-8")
    )
    return f"{shared_sql}SELECT * FROM (\n{select_sql})"


def _get_sql_file(query: Callable) -> Traversable:
    package = query.__module__.rpartition(".")[0]
    return resources.files(package) / "sql" / f"{query.__name__}.sql"
