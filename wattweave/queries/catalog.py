"""Discover the available queries and index them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wattweave import queries

Query = Callable[[SparkSession, str], DataFrame]

_HELPER_MODULES = ("catalog", "inputs", "sql")


def all_queries() -> dict[str, Query]:
    """Return every public function in this package that takes `(spark, data_dir)`, keyed by name."""
    module_names = (
        module.name
        for module in pkgutil.iter_modules(queries.__path__)
        if module.name not in _HELPER_MODULES
    )
    return {
        name: function
        for module in (
            importlib.import_module(f"{queries.__name__}.{name}")
            for name in module_names
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
