"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the subpackages of :mod:`rinkbook.plans`, keyed by name."""
    paths = sorted(Path(__file__).parent.glob("*/[!_]*.py"))
    modules = (
        import_module(f"{__package__}.{path.parent.name}.{path.stem}") for path in paths
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
