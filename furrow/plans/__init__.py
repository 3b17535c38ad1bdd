"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries compose the operators using the default seasons and years. Those that can be expressed in SQL are tested
against a file of the same name in ``sql``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from furrow.plans import (
    download,
    features,
    forest,
    geography,
    panels,
    scenarios,
    streams,
    training,
    yields,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    yields,
    download,
    panels,
    features,
    geography,
    forest,
    scenarios,
    training,
    streams,
)


def get_named_queries() -> dict[str, Query]:
    """Return all queries (the public functions of this package's modules), keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
