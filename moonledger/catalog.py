"""Registry of predefined queries and their reference SQL.

Most queries have an equivalent DuckDB SQL statement in their package's ``sql`` directory. It documents the result, and
the tests compare the Spark job against it. A ``-- uses: a, b as c`` line declares the statements it depends on.
"""

from __future__ import annotations

import importlib
import inspect
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "bronze",
    "silver",
    "gold",
    "timeline",
    "plans",
    "streaming",
    "audits",
    "behaviour",
    "estimation",
)
_USES_PATTERN = re.compile(r"^-- uses:(.*)", re.MULTILINE)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"moonledger.{package}.queries")
        for package in _PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _load_statements()


def build_sql(name: str) -> str:
    """Build the named statement as a self-contained query over the exported tables, with dependencies as CTEs."""
    dependencies = _resolve_dependencies(name)
    if not dependencies:
        return _load_statements()[name]
    ctes = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{_load_statements()[dependency]})"
        for alias, dependency in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{_load_statements()[name]})"


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return a statement's transitive dependencies as an alias-to-name mapping in topological order."""
    declarations = [
        declaration
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for declaration in line.split(",")
    ]
    resolved: dict[str, str] = {}
    for declaration in declarations:
        dependency, _, alias = declaration.strip().partition(" as ")
        resolved |= {
            **_resolve_dependencies(dependency),
            alias or dependency: dependency,
        }
    return resolved
