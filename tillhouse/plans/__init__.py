"""Predefined queries over a data folder, each a function of ``(spark, data_dir)``.

Queries that can be expressed in SQL have a matching ``*_SQL`` constant with a DuckDB reference
query, and the tests compare the two results. Queries that write tables use their own scratch
warehouse and never modify the data folder.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the functions defined in ``module`` that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    queries = {}
    for module in pkgutil.iter_modules(__path__, f"{__name__}."):
        queries |= discover_queries(importlib.import_module(module.name))
    return queries
