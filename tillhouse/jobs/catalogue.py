"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tillhouse.jobs import audits, checks, extracts, ingestion, layers, reports, streams

Job = Callable[..., DataFrame]

JOB_MODULES = (layers, ingestion, checks, audits, extracts, reports, streams)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the modules' public functions by name, excluding imported ones."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    return discover_jobs(*JOB_MODULES)
