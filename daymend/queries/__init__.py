"""Predefined queries over a directory of exported tables.

Each query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Reports read the
export directly. Jobs that modify tables run against copies in a temporary :class:`Workspace` and
return the data read back from it, so the export itself is never modified.

If a query can be expressed in plain SQL, a ``NAME.sql`` file next to it holds the DuckDB equivalent.
"""

from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from inspect import getmembers, isfunction
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from daymend.errors import InvalidArgument

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries (the public functions of the subpackages), keyed by name."""
    packages = (
        import_module(f"{__name__}.{module_info.name}")
        for module_info in iter_modules(__path__)
        if module_info.ispkg
    )
    return {
        name: function
        for package in packages
        for name, function in getmembers(package, isfunction)
        if function.__module__ == package.__name__ and not name.startswith("_")
    }


def find_query(name: str) -> Query:
    """Look up a query by name."""
    queries = all_queries()
    if name not in queries:
        raise InvalidArgument(
            f"there is no query {name}; choose from {', '.join(sorted(queries))}"
        )
    return queries[name]


def expected_sql(query: Query) -> str | None:
    """Return the reference SQL for a query, or ``None`` if it has none."""
    sql_file = files(query.__module__) / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
