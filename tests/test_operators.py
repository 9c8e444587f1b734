"""Tests comparing the generic operators with brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import assert_same_rows, rows
from touchline.operators import timeline
from touchline.operators.components import connected_components
from touchline.operators.quantiles import exact_quantiles
from touchline.operators.skew import repeat_rows
from touchline.operators.timeline import (
    RangeAggregate,
    count_pairs_within_days,
    find_pairs_within_days,
    with_range_aggregates,
)
from touchline.reports.channels import with_wilson_interval
from touchline.sources.tables import create_control_table

EVENTS_SCHEMA = "id int, key string, day date"


def random_events(seed: int, count: int) -> list[tuple]:
    """Generate random events around the Unix epoch to cover both negative and positive epoch days."""
    rng = random.Random(seed)
    days = [
        None,
        *(date(1969, 12, 20) + timedelta(days=offset) for offset in range(25)),
    ]
    return [
        (event_id, rng.choice(["hot", "hot", "a", "b", None]), rng.choice(days))
        for event_id in range(count)
    ]


def get_day_offsets(row: tuple, events: list[tuple]) -> dict[int, int]:
    _, key, day = row
    return {
        event_id: (event_day - day).days
        for event_id, event_key, event_day in events
        if key and event_key == key and day and event_day
    }


@pytest.mark.parametrize(
    ("start", "end"), [(0, 3), (-3, 0), (None, -1), (1, None), (-2, None), (None, None)]
)
def test_range_aggregates_match_brute_force(spark, start, end):
    probes = random_events(1, 40)
    events = random_events(2, 80)
    aggregates = {
        "events": RangeAggregate.count(start, end),
        "least_id": RangeAggregate(F.min, col("id"), start, end),
    }
    actual = with_range_aggregates(
        create_control_table(spark, probes, EVENTS_SCHEMA),
        "day",
        create_control_table(spark, events, EVENTS_SCHEMA),
        "day",
        ["key"],
        aggregates,
    )

    window = range(-99 if start is None else start, 99 if end is None else end + 1)
    matches = {
        row[0]: [
            event_id
            for event_id, days in get_day_offsets(row, events).items()
            if days in window
        ]
        for row in probes
    }
    assert rows(actual, "id", *aggregates) == [
        (probe_id, len(ids) or None, min(ids, default=None))
        for probe_id, ids in matches.items()
    ]


@pytest.mark.parametrize("days", [0, 4])
def test_pairs_within_window_are_listed_and_counted(spark, monkeypatch, days):
    monkeypatch.setattr(timeline, "_PARTNERS_PER_SLICE", 3)
    events = random_events(3, 120)
    expected = [
        (row[0], next_id)
        for row in events
        for next_id, gap in get_day_offsets(row, events).items()
        if 0 <= gap <= days
    ]
    expected = sorted(pair for pair in expected if pair[0] != pair[1])

    df = create_control_table(spark, events, EVENTS_SCHEMA)
    assert (
        rows(find_pairs_within_days(df, ["key"], "day", "id", days), "id", "next_id")
        == expected
    )
    pair_count = (
        count_pairs_within_days(df, ["key"], "day", days).agg(F.sum("pairs")).first()[0]
    )
    assert pair_count == len(set(map(frozenset, expected)))


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(600), 600)
    edges = list(zip(chain, chain[1:], strict=False))
    edges += [(1_500, leaf) for leaf in range(1_000, 1_200)] + [
        (7_000, 7_000),
        (None, 1),
    ]
    edges += [
        (rng.randrange(2_000, 2_300), rng.randrange(2_000, 2_300)) for _ in range(150)
    ]

    components: list[set[int]] = []
    for edge in (set(edge) for edge in edges if None not in edge):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    expected = sorted(
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    )
    assert (
        rows(connected_components(create_control_table(spark, edges, "a int, b int")))
        == expected
    )


def test_exact_quantiles_match_numpy_across_buckets(spark):
    rng = random.Random(5)
    samples = {
        "many": [rng.randrange(-9_000, 9_000) for _ in range(301)] + [7] * 150,
        None: [5, 600],
        "one": [-1],
    }
    frequencies = [
        (name, Decimal(cents) / 100, n)
        for name, sample in samples.items()
        for cents, n in Counter(sample).items()
    ]
    quantiles = {"least": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "greatest": 1.0}
    df = create_control_table(
        spark, frequencies, "name string, value decimal(12,2), frequency bigint"
    )
    expected = [
        (name, *map(float, np.quantile(sample, list(quantiles.values())) / 100))
        for name, sample in samples.items()
    ]
    assert_same_rows(
        exact_quantiles(df, ["name"], quantiles, band_width=10).collect(), expected
    )


def test_repeat_rows(spark):
    df = create_control_table(
        spark, [("a", 1), ("a", 1), ("b", 4), ("c", 9)], "name string, times bigint"
    )
    assert Counter(rows(repeat_rows(df, "times", per_task=4))) == {
        ("a",): 2,
        ("b",): 4,
        ("c",): 9,
    }


def test_wilson_interval_matches_textbook_values(spark):
    rates = create_control_table(
        spark, [(0, 0), (0, 20), (15, 148), (29, 29), (81, 263)], "hits int, trials int"
    )
    bounds = [row[2:] for row in rows(with_wilson_interval(rates, "hits", "trials"))]
    assert bounds == [
        (None, None),
        (0.0, 16.1),
        (6.2, 16.0),
        (88.3, 100.0),
        (25.5, 36.6),
    ]
