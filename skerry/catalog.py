"""Job discovery. A job is a public function in a job module whose first parameters are `(spark, source)`."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

JOB_PACKAGES = ("skerry.plans", "skerry.streaming")


def discover_jobs(
    packages: Sequence[str] = JOB_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs in `packages`, keyed by name, in module order."""
    jobs = {}
    for package in map(importlib.import_module, packages):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in vars(module).items():
                if (
                    inspect.isfunction(function)
                    and function.__module__ == module_info.name
                ):
                    parameters = list(inspect.signature(function).parameters)
                    if parameters[:2] == ["spark", "source"] and not name.startswith(
                        "_"
                    ):
                        jobs[name] = function
    return jobs
