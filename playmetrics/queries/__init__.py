"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries run the operators and jobs on the input tables with the team's standard settings. Those that
write tables also accept a ``target`` directory, which defaults to scratch storage that lasts for the
lifetime of the application.

Where a query can be expressed in plain SQL, ``sql/<name>.sql`` provides an independent reference
implementation in DuckDB's dialect that the tests compare against.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    queries = {}
    for module in pkgutil.iter_modules(__path__, f"{__name__}."):
        functions = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        queries |= {
            name: query
            for name, query in functions
            if query.__module__ == module.name and name[0] != "_"
        }
    return dict(sorted(queries.items()))


def sql_definition(name: str) -> str | None:
    """Return a query's reference SQL, if any, expanding each ``${other}`` to that file's SQL as a subquery."""
    sql_file = resources.files(__name__) / "sql" / f"{name}.sql"
    if not sql_file.is_file():
        return None
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{sql_definition(match[1])})",
        sql_file.read_text(encoding="utf-8"),
    )
