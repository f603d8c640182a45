"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from candlemill.plans import (
    dashboard,
    indicators,
    ingest,
    learning,
    loading,
    market,
    quality,
    quotes,
    requests,
    revisions,
    steps,
    streams,
)

_MODULES = (
    loading,
    ingest,
    revisions,
    quotes,
    dashboard,
    requests,
    quality,
    market,
    indicators,
    learning,
    streams,
    steps,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
