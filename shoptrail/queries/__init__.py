"""Built-in queries that take a SparkSession and a directory of message tables.

Each returns a DataFrame. Queries that write tables use a new scratch directory and return the
written data. To persist those tables, use :mod:`shoptrail.jobs` or :mod:`shoptrail.streaming`.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoptrail.queries import (
    behaviour,
    customers,
    estimates,
    exports,
    history,
    live,
    privacy,
    quality,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    warehouse,
    exports,
    quality,
    history,
    privacy,
    customers,
    behaviour,
    live,
    estimates,
)


def all_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }


def get_query_defaults(query: Query) -> dict[str, object]:
    """Return a query's optional parameters and their default values."""
    parameters = inspect.signature(query).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }
