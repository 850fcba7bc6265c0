"""Named queries over a deployment's tables, each a function of `(spark, data_dir)`.

A query that runs a job gives it a new directory in the shared workspace, waits until the job has
processed all input, and returns its output. Each module has a `<module>_sql` counterpart with
independent DuckDB SQL reference implementations for the tests.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "messages",
    "scoring",
    "jobs",
    "live",
    "history",
    "alarms",
    "vision",
    "metrics",
    "learning",
)


def get_query_registry() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{area}") for area in AREAS)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }
