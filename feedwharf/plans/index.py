"""Discover jobs by name and load their equivalent SQL."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import resources
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from feedwharf import plans

Job = Callable[..., DataFrame]

_INCLUDE = re.compile(r"^ *-- include (\S+)$", re.MULTILINE)


def discover_jobs() -> dict[str, Job]:
    """Find all public functions under ``plans`` that map ``(spark, data_dir)`` to a DataFrame."""
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs.items()))


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in a module, excluding imported ones."""
    members = inspect.getmembers(module, _is_job)
    return {name: job for name, job in members if job.__module__ == module.__name__}


def load_equivalent_sql(job: Job) -> str | None:
    """Load a job's DuckDB statement from the ``.sql`` file next to its module, if one exists.

    The statement references input tables by name. Each ``-- include PATH`` line is replaced with
    the contents of that package file, so statements can share line-parsing logic.
    """
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return _expand_includes(sql_path.read_text("utf-8")) if sql_path.is_file() else None


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    required = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        not member.__name__.startswith("_")
        and required == ["spark", "data_dir"]
        and signature.return_annotation in (DataFrame, "DataFrame")
    )


def _expand_includes(statement: str) -> str:
    package_root = resources.files("feedwharf")
    return _INCLUDE.sub(
        lambda match: _expand_includes((package_root / match[1]).read_text("utf-8")),
        statement,
    )
