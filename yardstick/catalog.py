"""Names of the jobs a user can run from the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from yardstick.plans import (
    audit,
    certainty,
    ingest,
    learning,
    profiling,
    publish,
    reports,
    revisits,
    scoring,
    seasonality,
    staffing,
    tracking,
)
from yardstick.streaming import jobs as streaming

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    scoring, seasonality, audit, profiling, reports, tracking, revisits, certainty, publish, ingest, staffing, learning, streaming
)


def jobs() -> dict[str, Job]:
    """Every public job function, by name: callables defined in a jobs module
    whose first two parameters are the session and the data folder and whose
    other parameters all have defaults."""
    import inspect

    found: dict[str, Job] = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            rest_default = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "data_dir"] and rest_default:
                found[name] = fn
    return dict(sorted(found.items()))
