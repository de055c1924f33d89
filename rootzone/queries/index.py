"""Query discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from rootzone import queries, streaming


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return public queries and streaming jobs taking ``(spark, data_dir, ...)``, keyed by name."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (queries, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
