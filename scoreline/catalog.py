"""Registry of archive queries by name. A query is a function that takes a session and the archive root."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("plans", "quality", "names", "updates", "streaming", "reports", "models")


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = (import_module(f"scoreline.{package}.queries") for package in PACKAGES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
