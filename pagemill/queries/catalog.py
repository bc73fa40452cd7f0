"""Discover queries and look them up by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from pagemill import queries

Query = Callable[[SparkSession, str], DataFrame]


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    takes_dataset = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return takes_dataset and signature.return_annotation is DataFrame


def all_queries() -> dict[str, Query]:
    """Return this package's (spark, data_dir) -> DataFrame functions, keyed and sorted by name."""
    modules = [
        import_module(info.name)
        for info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    ]
    queries_by_name = {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_query(function)
    }
    return dict(sorted(queries_by_name.items()))
