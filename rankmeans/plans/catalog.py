"""Registry of the built-in jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame

from rankmeans.plans import (
    drafts,
    files,
    fits,
    groups,
    ingest,
    insight,
    labels,
    prediction,
    quality,
    ranks,
    streams,
    upkeep,
    wide,
)

_MODULES = (
    files,
    ingest,
    ranks,
    labels,
    drafts,
    groups,
    fits,
    wide,
    quality,
    insight,
    prediction,
    upkeep,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
