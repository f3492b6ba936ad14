"""Registry of queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from salesmart.queries import (
    baskets,
    intake,
    loads,
    models,
    publishing,
    replicas,
    reporting,
    segments,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    intake,
    loads,
    replicas,
    reporting,
    segments,
    baskets,
    models,
    publishing,
    streams,
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
