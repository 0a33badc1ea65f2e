"""Job and report registry: functions in ``plans`` and ``streaming`` whose first parameters are ``(spark, source)``."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from importlib import import_module
from pkgutil import iter_modules
from types import ModuleType

from pyspark.sql import DataFrame

from viewledger import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs(modules: Iterable[ModuleType]) -> dict[str, Job]:
    functions = (
        function
        for module in modules
        for _, function in inspect.getmembers(module, inspect.isfunction)
    )
    return {
        job.__name__: job
        for job in functions
        if [*inspect.signature(job).parameters][:2] == ["spark", "source"]
    }


JOBS = discover_jobs(
    import_module(module.name)
    for package in (plans, streaming)
    for module in iter_modules(package.__path__, f"{package.__name__}.")
)
