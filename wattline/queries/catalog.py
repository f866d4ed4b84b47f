"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wattline.queries import (
    energy,
    ingest,
    learning,
    live,
    patterns,
    performance,
    series,
    stages,
    store,
)

_MODULES = (
    ingest,
    store,
    energy,
    series,
    patterns,
    performance,
    live,
    learning,
    stages,
)


@dataclass(frozen=True)
class Query:
    """A query function with its description and optional equivalent SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    sql: str | None


def all_queries() -> dict[str, Query]:
    """Discover each public function in the query modules and its ``<NAME>_SQL`` constant, if any."""
    return {
        name: Query(
            member,
            member.__doc__.splitlines()[0],
            vars(module).get(f"{name.upper()}_SQL"),
        )
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
