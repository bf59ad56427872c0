"""Names of the runnable jobs, for the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripworks.runs import audits, cleaning, ingest, models, planning, publishing, reports, streams

_MODULES = (cleaning, reports, planning, audits, ingest, publishing, streams, models)


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job ``(spark, tables_dir) -> DataFrame`` by name."""
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "tables_dir"] and name != "exact_clean":
                jobs[name] = fn
    return jobs
