"""Registry of the jobs that run on a data folder, keyed by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = (
    "kerbside.plans",
    "kerbside.quality",
    "kerbside.reports",
    "kerbside.models",
)


def jobs() -> dict[str, Job]:
    """Discover the public functions in the job packages whose first two parameters are ``spark`` and ``data_dir``."""
    modules = [
        import_module(module.name)
        for package in _JOB_PACKAGES
        for module in pkgutil.iter_modules(
            import_module(package).__path__, f"{package}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and parameters(function)[:2] == ["spark", "data_dir"]
    }


def parameters(job: Job) -> list[str]:
    """Return a job's parameter names. Jobs that write tables take ``target``; model jobs take ``model_path``."""
    return list(inspect.signature(job).parameters)


def summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
