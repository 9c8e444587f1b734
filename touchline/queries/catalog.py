"""Query lookup by name."""

from __future__ import annotations

from touchline.queries import (
    deliveries,
    history,
    marts,
    models,
    profiles,
    quality,
    reports,
    streams,
)
from touchline.queries.assertions import Query, discover_queries


def all_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    return discover_queries(
        marts, deliveries, history, quality, profiles, reports, models, streams
    )
