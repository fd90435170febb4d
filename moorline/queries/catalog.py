"""Catalog of built-in jobs, keyed by name, for the CLI."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from moorline import queries


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in subpackages of :mod:`moorline.queries`, by name."""
    packages = (
        importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(queries.__path__)
        if module_info.ispkg
    )
    return {
        name: function
        for package in packages
        for name, function in inspect.getmembers(package, inspect.isfunction)
        if function.__module__ == package.__name__ and not name.startswith("_")
    }
