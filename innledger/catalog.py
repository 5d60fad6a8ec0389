"""Query discovery for the CLI and the tests."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "sources",
    "plans",
    "analytics",
    "audits",
    "matching",
    "models",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return all public `(spark, data_dir) -> DataFrame` functions by name, excluding `read_` helpers."""
    queries = {}
    for package in (import_module(f"innledger.{name}") for name in _PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                import_module(module.name), inspect.isfunction
            )
            queries |= {
                name: function
                for name, function in functions
                if _is_query(function, module.name)
            }
    return queries


def _is_query(function: Callable, module_name: str) -> bool:
    signature = inspect.signature(function)
    return (
        function.__module__ == module_name
        and not function.__name__.startswith(("_", "read_"))
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
