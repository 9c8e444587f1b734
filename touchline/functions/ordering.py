"""Sort keys for use in aggregates, and range predicates."""

from __future__ import annotations

import itertools
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit


def nulls_last_key(*columns: str) -> Column:
    """Build a struct that sorts by ``columns`` ascending with nulls last and exposes each as a named field.

    Taking its ``min`` selects the first row of a group with map-side partial aggregation.
    """
    fields = ", ".join(f"`{name}` IS NULL AS `no_{name}`, `{name}`" for name in columns)
    return expr(f"struct({fields})")


def range_conditions(value: Column, boundaries: Iterable[Column]) -> list[Column]:
    """Return a predicate for each half-open range split at ``boundaries``, including both unbounded ends."""
    below = [lit(False), *(value < boundary for boundary in boundaries), lit(True)]
    return [
        ~below_start & below_end for below_start, below_end in itertools.pairwise(below)
    ]
