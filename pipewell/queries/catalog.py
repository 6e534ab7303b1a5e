"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from pipewell.queries import (
    cleaning,
    deliveries,
    failures,
    links,
    maps,
    quality,
    risk,
    steps,
    streams,
    updates,
)

TOPICS = (
    deliveries,
    cleaning,
    updates,
    quality,
    links,
    maps,
    risk,
    failures,
    streams,
    steps,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the topic modules, keyed by name."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
