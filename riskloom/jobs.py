"""Discover the library's jobs by name. A job is a function whose first parameters are ``spark`` and ``data_dir``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = (
    "sources",
    "plans",
    "reports",
    "quality",
    "governance",
    "lineage",
    "streaming",
    "models",
)


def _is_job(member: object) -> bool:
    return inspect.isfunction(member) and list(inspect.signature(member).parameters)[
        :2
    ] == ["spark", "data_dir"]


def discover_jobs() -> dict[str, Job]:
    jobs = {}
    for package in (
        importlib.import_module(f"riskloom.{name}") for name in _JOB_PACKAGES
    ):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            jobs.update(
                inspect.getmembers(importlib.import_module(module.name), _is_job)
            )
    return jobs
