"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfsmith.queries import (
    candidates,
    choice,
    elasticity,
    history,
    preferences,
    similarity,
    stock,
    streams,
    trade,
    upkeep,
)

_QUERY_MODULES = (
    history,
    elasticity,
    candidates,
    choice,
    upkeep,
    streams,
    trade,
    stock,
    similarity,
    preferences,
)
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
