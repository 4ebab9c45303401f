"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

Each query reads the datasets it needs, runs one job or report, and writes only to a fresh
workspace, so the data directory is never modified. Where the result can be expressed in plain SQL,
a ``<NAME>_SQL`` constant holds the DuckDB equivalent, and the tests compare the two.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def available_queries() -> dict[str, Query]:
    """Return this package's public functions requiring only ``spark`` and ``data_dir``, by name."""
    module_names = (
        module_info.name
        for module_info in pkgutil.iter_modules(__path__, f"{__name__}.")
    )
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and _get_required_parameters(function) == ["spark", "data_dir"]
    }


def _get_required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
