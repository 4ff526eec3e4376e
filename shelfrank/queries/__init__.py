"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

``data_dir`` holds the input tables as ``<name>.parquet``. Queries that publish files write to a new
folder under ``spark.checkpoint.dir``; call the underlying job to choose the location. Each ``*_sql`` module
is a DuckDB SQL reference implementation of the corresponding query module, and the tests compare the two.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

MODULES = ("raw_zone", "features", "retrieval", "monitoring", "streams")


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    modules = [import_module(f"{__name__}.{module}") for module in MODULES]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
