"""Discovery and lookup of the built-in queries by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from footfall import queries

Query = Callable[[SparkSession, str], DataFrame]

_HELPER_MODULES = ("index", "inputs")


def all_queries() -> dict[str, Query]:
    """Return every public ``(spark, data_dir)`` function defined in a query module, keyed by name."""
    module_names = (module.name for module in pkgutil.iter_modules(queries.__path__))
    modules = [
        import_module(f"{queries.__name__}.{name}")
        for name in module_names
        if name not in _HELPER_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the reference SQL that defines the query's expected result, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
