"""Discovery of named queries and their reference SQL."""

from __future__ import annotations

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_FOLDER = Path(__file__).parent


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the ``queries`` modules, keyed by name."""
    subpackages = [
        module.name for module in pkgutil.iter_modules([str(_FOLDER)]) if module.ispkg
    ]
    modules = [
        import_module(f"{__package__}.{subpackage}.queries")
        for subpackage in subpackages
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _with_shared_views(statement: str) -> str:
    view_paths = [
        path
        for path in sorted(_FOLDER.glob("*.sql"))
        if re.search(rf"\b{path.stem}\b", statement)
    ]
    ctes = ",\n".join(
        f"{path.stem} AS (\n{_with_shared_views(path.read_text('utf-8'))})"
        for path in view_paths
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if view_paths else statement


def get_reference_sql(query: Query) -> str | None:
    """Return a query's equivalent DuckDB statement over the input tables, or None if it has no SQL equivalent.

    The statements favour readability over performance and share no code with the queries that are tested
    against them. A statement may reference the shared views defined by the ``.sql`` files in this directory.
    """
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return _with_shared_views(path.read_text("utf-8")) if path.exists() else None
