"""Gap-based sessionization of dates and date intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from touchline.functions.dates import days_between


def sessionize(
    df: DataFrame,
    window: WindowSpec,
    start_col: str,
    end_col: str,
    gap_days: int | Column,
) -> DataFrame:
    """Add ``pause`` (days since the latest preceding ``end_col``) and a 1-based ``session`` number.

    A new session starts after a gap of more than ``gap_days``. Each partition of ``window`` is processed
    by a single task, so pre-aggregate large partitions to days or intervals.
    """
    latest_end = F.max(end_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
    gap_count = count_if(col("pause") > gap_days).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumn("pause", days_between(latest_end, start_col)).withColumn(
        "session", gap_count + 1
    )


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], weight_col: str, gap_days: int
) -> DataFrame:
    """Merge each key's intervals (``first_date`` to ``last_date``) that are at most ``gap_days`` apart.

    ``weight_col`` is summed. A single day is also an interval, so new rows and stored sessions merge the same
    way. Intervals are pre-aggregated by start date, which limits each key to one row per calendar day.
    """
    agg_exprs = F.max("last_date").alias("last_date"), F.sum(weight_col).alias(
        weight_col
    )
    by_day = intervals.groupBy(*keys, "first_date").agg(*agg_exprs)
    sessions = sessionize(
        by_day,
        Window.partitionBy(*keys).orderBy("first_date"),
        "first_date",
        "last_date",
        gap_days,
    )
    return (
        sessions.groupBy(*keys, "session")
        .agg(F.min("first_date").alias("first_date"), *agg_exprs)
        .drop("session")
    )
