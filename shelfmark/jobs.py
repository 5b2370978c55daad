"""Discovery of runnable jobs by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from shelfmark import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions in ``plans`` and ``streaming`` that require only ``spark`` and ``data_dir``, by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, func in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                parameters = inspect.signature(func).parameters.values()
                if [
                    param.name for param in parameters if param.default is param.empty
                ] == ["spark", "data_dir"]:
                    jobs[name] = func
    return dict(sorted(jobs.items()))
