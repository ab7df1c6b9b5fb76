"""Registry of the library's queries and their reference SQL.

A query is a public function in a package's `queries` module that takes `(spark, source_dir)`. Most
have a file of the same name in the adjacent `sql` directory, which defines the expected result in
plain DuckDB SQL over views named after the source tables. Spark never runs the reference SQL; the
tests compare its result with the query's.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

QUERY_PACKAGES = (
    "sources",
    "models",
    "plans",
    "quality",
    "analytics",
    "learning",
    "streaming",
)

_INCLUDE_PATTERN = re.compile(r"^ *-- include: (\w+)$", re.MULTILINE)


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in package order."""
    modules = (
        import_module(f"tripmart.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def specification(name: str) -> str | None:
    """Return the named SQL with `-- include: <name>` directives expanded, or None if not found."""
    for package in QUERY_PACKAGES:
        sql_file = resources.files(f"tripmart.{package}") / "sql" / f"{name}.sql"
        if sql_file.is_file():
            return _INCLUDE_PATTERN.sub(_included, sql_file.read_text(encoding="utf-8"))
    return None


def _included(line: re.Match[str]) -> str:
    included_sql = specification(line[1])
    if included_sql is None:
        raise FileNotFoundError(f"no SQL named {line[1]} to include")
    return included_sql
