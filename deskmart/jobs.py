"""Job registry: discovers the public functions that take a Spark session and a source directory."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = "graph learning lifecycle matching models plans quality reports sources streaming".split()
_JOB_PARAMETERS = (["spark", "source_dir"], ["spark", "csv_dir"])


@cache
def all_jobs() -> dict[str, Job]:
    """Return all jobs and reports keyed by name, ordered by defining module."""
    modules = (
        importlib.import_module(module.name)
        for package in (
            importlib.import_module(f"deskmart.{name}") for name in _JOB_PACKAGES
        )
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] in _JOB_PARAMETERS
    }
