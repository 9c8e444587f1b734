"""Skew-safe range and as-of joins on dates."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    datediff,
    explode,
    floor,
    lit,
    unix_date,
)

from touchline.operators.skew import (
    explode_salts,
    repartition_for_fan_out,
    skew_safe_join,
    assign_salt,
)
from touchline.sources.scratch import materialize

_PARTNERS_PER_SLICE = 1_000


@dataclass(frozen=True)
class RangeAggregate:
    """An aggregate over the events ``start`` to ``end`` days after a given date, both inclusive.

    ``aggregate`` must support re-aggregating partial results, like ``sum``, ``min`` or ``max``. A bound of
    None means unbounded. ``min`` or ``max`` of a struct whose first field is the date gives an as-of join.
    """

    aggregate: Callable[[str], Column]
    value: Column
    start: int | None = None
    end: int | None = None

    @classmethod
    def count(cls, start: int | None = None, end: int | None = None) -> RangeAggregate:
        return cls(F.sum, lit(1), start, end)

    def frame(self, timeline: WindowSpec, day_number: Column) -> WindowSpec:
        """Build the range frame, reversed if ``end`` is unbounded, since Spark only grows frames at their end."""
        if self.end is None:
            upper_bound = (
                Window.unboundedFollowing if self.start is None else -self.start
            )
            return timeline.orderBy(day_number.desc()).rangeBetween(
                Window.unboundedPreceding, upper_bound
            )
        start = Window.unboundedPreceding if self.start is None else self.start
        return timeline.orderBy(day_number).rangeBetween(start, self.end)


def range_aggregates_by_day(
    rows: DataFrame,
    day: str,
    events: DataFrame,
    event_day: str,
    keys: Sequence[str],
    measures: Mapping[str, RangeAggregate],
) -> DataFrame:
    """Compute ``row_count`` and the range aggregates over ``events`` for each key and day in ``rows``.

    Both inputs are pre-aggregated by key and day before windowing, so a task sees at most one row
    per key and calendar day. Null keys and days are dropped. A measure with no events in range is null.
    """
    query_rows = rows.select(*keys, day, lit(1).alias("row_count"))
    event_rows = events.select(
        *keys,
        col(event_day).alias(day),
        *(measure.value.alias(name) for name, measure in measures.items()),
    )
    by_day = (
        query_rows.unionByName(event_rows, allowMissingColumns=True)
        .dropna(subset=[*keys, day])
        .groupBy(*keys, day)
        .agg(
            F.count("row_count").alias("row_count"),
            *(m.aggregate(name).alias(name) for name, m in measures.items()),
        )
    )
    window = Window.partitionBy(*keys)
    day_number = col("_day_number")
    window_exprs = {
        name: m.aggregate(name).over(m.frame(window, day_number))
        for name, m in measures.items()
    }
    return (
        by_day.withColumn("_day_number", unix_date(day))
        .withColumns(window_exprs)
        .filter("row_count > 0")
        .drop(day_number)
    )


def with_range_aggregates(
    rows: DataFrame,
    day: str,
    events: DataFrame,
    event_day: str,
    keys: Sequence[str],
    measures: Mapping[str, RangeAggregate],
) -> DataFrame:
    """Add the measures from ``range_aggregates_by_day`` to every row. ``rows`` is read twice."""
    by_day = range_aggregates_by_day(rows, day, events, event_day, keys, measures)
    return skew_safe_join(rows, by_day.drop("row_count"), [*keys, day])


def find_pairs_within_days(
    rows: DataFrame, keys: Sequence[str], day: str, id_col: str, days: int
) -> DataFrame:
    """Return ordered pairs of distinct rows with the same key, where the second is 0 to ``days`` days after the first.

    The second row's columns are prefixed with ``next_``. Only rows in the same or adjacent date bins are
    compared, which keeps the cost proportional to the output size. Large bins are salted
    to distribute their pairs across tasks.
    """
    bin_keys = [*keys, "period"]
    binned = materialize(
        rows.dropna(subset=[*keys, day]).withColumn(
            "period", floor(unix_date(day) / (days + 1))
        )
    )
    salt_counts = binned.groupBy(*bin_keys).agg(
        ceil(F.count("*") / _PARTNERS_PER_SLICE).alias("slices")
    )

    exploded = binned.withColumn("period", explode(array("period", col("period") + 1)))
    left = skew_safe_join(exploded, salt_counts, bin_keys, "inner").withColumn(
        "slice", explode_salts()
    )
    right = skew_safe_join(binned, salt_counts, bin_keys, "inner").select(
        *bin_keys,
        assign_salt(id_col).alias("slice"),
        *(col(name).alias(f"next_{name}") for name in rows.columns if name not in keys),
    )
    pairs = repartition_for_fan_out(left, *bin_keys, "slice").join(
        right, [*bin_keys, "slice"]
    )
    is_valid_pair = datediff(f"next_{day}", day).between(0, days) & (
        col(id_col) != col(f"next_{id_col}")
    )
    return pairs.filter(is_valid_pair).drop("period", "slice", "slices")


def count_pairs_within_days(
    rows: DataFrame, keys: Sequence[str], day: str, days: int
) -> DataFrame:
    """Count unordered ``pairs`` of rows at most ``days`` apart, per key and start day, without materializing them."""
    by_day = range_aggregates_by_day(
        rows, day, rows, day, keys, {"later": RangeAggregate.count(0, days)}
    )
    return by_day.selectExpr(
        *keys, day, "row_count * later - row_count * (row_count + 1) div 2 AS pairs"
    )
