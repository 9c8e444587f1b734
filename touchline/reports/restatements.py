"""Restatements of the monthly KPIs between snapshots, caused by late-arriving data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from touchline.operators.cohorts import COHORT_KEYS
from touchline.operators.reshape import union_tables
from touchline.sources.tables import create_control_table

_MEASURES = ("leads", "conversions", "active_premium")


def cohort_restatements(
    snapshots_df: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Compute KPI deltas between consecutive snapshots for every cohort present in either one.

    ``as_of_dates`` lists the ``as_of`` date of every snapshot, including empty ones. ``is_restated`` flags cohorts
    that changed even though the previous snapshot marked them complete.
    """
    current_df = snapshots_df.select(
        "as_of", *COHORT_KEYS, struct(*_MEASURES, "is_complete").alias("now")
    )
    date_pairs_df = create_control_table(
        snapshots_df.sparkSession,
        pairwise(sorted(as_of_dates)),
        "as_of date, next date",
    )
    previous_df = current_df.join(date_pairs_df, "as_of").selectExpr(
        "next AS as_of", *COHORT_KEYS, "now AS before"
    )
    paired_df = (
        union_tables([current_df, previous_df])
        .groupBy("as_of", *COHORT_KEYS)
        .agg(*(F.max(x).alias(x) for x in ("now", "before")))
    )
    delta_exprs = {
        name: f"coalesce(now.{name}, 0) - coalesce(before.{name}, 0)"
        for name in _MEASURES
    }
    has_changed = " OR ".join(f"{delta} != 0" for delta in delta_exprs.values())
    return paired_df.selectExpr(
        "as_of",
        *COHORT_KEYS,
        *(f"coalesce(now.{name}, 0) AS {name}" for name in _MEASURES),
        "now.is_complete",
        *(f"{delta} AS {name}_change" for name, delta in delta_exprs.items()),
        f"before.is_complete IS TRUE AND ({has_changed}) AS is_restated",
    )
