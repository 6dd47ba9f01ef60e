"""Discover the built-in queries by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wedgework.queries import (
    estimates,
    evolution,
    inputs,
    links,
    listing,
    measures,
    memberships,
    steps,
    structure,
)

_TOPICS = (
    inputs,
    listing,
    steps,
    measures,
    memberships,
    links,
    evolution,
    structure,
    estimates,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _TOPICS
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
