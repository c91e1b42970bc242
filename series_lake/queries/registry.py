"""Registry of the built-in queries."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

GROUPS = (
    "ingest",
    "loading",
    "reports",
    "landing",
    "population",
    "quality",
    "revisions",
    "series",
    "models",
    "streams",
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    modules = (import_module(f"{__package__}.{group}") for group in GROUPS)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
