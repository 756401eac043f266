"""Discovery of the queries and jobs that the CLI can run by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillscope import jobs, plans, streaming


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public plan, job and streaming functions with a ``(spark, source, ...)`` signature, keyed by name."""
    queries = {}
    for package in (plans, jobs, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_public_definition = (
                    function.__module__ == module.__name__ and not name.startswith("_")
                )
                if is_public_definition and list(
                    inspect.signature(function).parameters
                )[:2] == ["spark", "source"]:
                    queries[name] = function
    return queries
