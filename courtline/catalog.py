"""Discovery of batch and streaming jobs by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from courtline import jobs, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all public ``(spark, data_dir, ...) -> DataFrame`` job functions, keyed by name."""
    modules = (
        import_module(f"{package.__name__}.{module.name}")
        for package in (jobs, streaming)
        for module in iter_modules(package.__path__)
    )
    return dict(sorted(job for module in modules for job in get_module_jobs(module)))


def get_module_jobs(module) -> list[tuple[str, Job]]:
    return [
        (name, function)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation is DataFrame
    ]
