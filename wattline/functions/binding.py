"""Helpers for binding values and building literals in column expressions."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced repeatedly."""
    return F.transform(F.array(value), func)[0]


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal, sending its values to the JVM in one call, not one per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
