"""Query discovery for lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from seriesflow.plans import (
    dashboard,
    economy,
    exchange,
    loading,
    monitoring,
    revisions,
    series,
    streams,
    validation,
)

QUERY_MODULES = [
    series,
    loading,
    exchange,
    validation,
    monitoring,
    dashboard,
    revisions,
    economy,
    streams,
]


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
