"""Job registry. Each job takes a SparkSession and the directory of the input tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "sources",
    "regions",
    "panel",
    "trends",
    "series",
    "models",
    "streaming",
    "plans",
)


def jobs(areas: Sequence[str] = AREAS) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each area's ``jobs`` module, keyed by name."""
    modules = [import_module(f"hearthstat.{area}.jobs") for area in areas]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
