"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tarry.plans import (
    audience,
    dwell,
    history,
    ingest,
    lateness,
    models,
    offsets,
    state,
    streams,
    upkeep,
)

_MODULES = (
    streams,
    upkeep,
    dwell,
    lateness,
    history,
    ingest,
    state,
    offsets,
    audience,
    models,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the job modules that takes `(spark, data_dir)`."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }
