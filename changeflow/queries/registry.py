"""Registry for looking up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from changeflow.queries import (
    alerts,
    audits,
    capture,
    history,
    mirrors,
    monitoring,
    replication,
    temporals,
    upserts,
    windows,
)

_QUERY_MODULES = (
    capture,
    temporals,
    windows,
    replication,
    upserts,
    alerts,
    mirrors,
    history,
    audits,
    monitoring,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
