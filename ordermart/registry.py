"""Every ready-made query by name: the public functions of the packages' ``queries`` modules."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "marts", "quality", "jobs", "mining", "models")


def get_all_queries() -> dict[str, Query]:
    """Each query takes a session and a folder of raw tables."""
    modules = [import_module(f"ordermart.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
