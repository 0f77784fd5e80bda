"""Registry of named queries and the reference SQL that independently defines their expected results."""

from __future__ import annotations

import importlib
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGE_DIR = Path(__file__).parent
_QUERY_PACKAGES = (
    "dashboard",
    "dimensions",
    "market",
    "models",
    "pay",
    "plans",
    "quality",
    "skills",
    "streaming",
    "succession",
)
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")
_query_registry: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Register a function taking ``(spark, data_dir)`` as a CLI query under its function name."""
    _query_registry[function.__name__] = function
    return function


def get_registered_queries() -> dict[str, Query]:
    """Import the query modules and return all registered workforce queries, keyed by name."""
    for package in _QUERY_PACKAGES:
        for module in pkgutil.iter_modules(
            [str(_PACKAGE_DIR / package)], f"{__package__}.{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_query_registry.items()))


@cache
def sql_files() -> dict[str, Path]:
    """Return the paths of the SQL definitions bundled with the package, keyed by name."""
    return {path.stem: path for path in _PACKAGE_DIR.glob("*/sql/*.sql")}


def expand_sql(template: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named SQL definition as a subquery."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{get_sql_definition(match[1])}\n)", template.strip()
    )


def get_sql_definition(name: str) -> str:
    """Return the reference SQL for query ``name`` as a single DuckDB statement over the input tables."""
    return expand_sql(sql_files()[name].read_text(encoding="utf-8"))
