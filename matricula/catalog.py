"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matricula.audits import queries as audits
from matricula.jobs import queries as jobs
from matricula.models import queries as models
from matricula.plans import queries as plans
from matricula.reports import queries as reports
from matricula.sketches import queries as sketches
from matricula.steps import columns, grouping, joining, selection, storage
from matricula.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]

_STEP_MODULES = (storage, selection, columns, joining, grouping)


def get_all_queries() -> dict[str, Query]:
    """Return all query functions by name. Each takes a session and a directory of extracts."""
    return {
        name: member
        for module in (
            jobs,
            plans,
            audits,
            reports,
            sketches,
            models,
            streams,
            *_STEP_MODULES,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
