"""Discover the named queries and load their equivalent DuckDB SQL."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from fairday.plans import (
    datasets,
    day_plans,
    evaluation,
    features,
    labels,
    logs,
    monitoring,
    registry,
    serving,
    streams,
    studies,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    datasets,
    labels,
    features,
    training,
    studies,
    serving,
    evaluation,
    registry,
    monitoring,
    logs,
    day_plans,
    streams,
)

_USES_DIRECTIVE = "-- uses:"


def get_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_equivalent_sql(name: str) -> str | None:
    """Load the DuckDB SQL that reproduces a query's exact result from the input tables, or return None if absent.

    If a file's first line is ``-- uses: a, b as c``, the files ``a`` and ``b`` are included as CTEs ``a`` and ``c``.
    """
    sql_file = resources.files(__package__) / "sql" / f"{name}.sql"
    if not sql_file.is_file():
        return None
    statement = sql_file.read_text(encoding="utf-8")
    if not statement.startswith(_USES_DIRECTIVE):
        return statement
    dependencies = [
        part.split()
        for part in statement.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(",")
    ]
    ctes = ",\n".join(
        f"{tokens[-1]} AS (\n{load_equivalent_sql(tokens[0])})"
        for tokens in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})\n"
