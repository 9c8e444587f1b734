"""Compute exact quantiles of amounts without collecting a group's values into a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from touchline.operators.skew import skew_safe_join

# Amounts have 12 digits of precision, so there are at most two million bands of at most one million values each.
AMOUNT_BAND_WIDTH = 10_000


def exact_quantiles(
    frequencies: DataFrame,
    group_keys: Sequence[str],
    probabilities: Mapping[str, float],
    band_width: float = AMOUNT_BAND_WIDTH,
) -> DataFrame:
    """Return one quantile column per ``probabilities`` entry, linearly interpolated at ``(n - 1) * probability``.

    ``frequencies`` has one row per group and distinct non-null ``value``, with its ``frequency``. Ranking runs
    in two stages (bands within a group, then values within a band) to keep window partitions small.
    """
    banded = frequencies.withColumn("band", floor(col("value") / band_width))
    group_window = Window.partitionBy(*group_keys)
    band_offsets = (
        banded.groupBy(*group_keys, "band")
        .agg(F.sum("frequency").alias("in_band"))
        .select(
            *group_keys,
            "band",
            (
                F.sum("in_band").over(group_window.orderBy("band")) - col("in_band")
            ).alias("below_band"),
            (F.sum("in_band").over(group_window) - 1).alias("last_position"),
        )
    )
    cumulative_count = col("below_band") + F.sum("frequency").over(
        Window.partitionBy(*group_keys, "band").orderBy("value")
    )
    ranked = skew_safe_join(
        banded, band_offsets, [*group_keys, "band"], "inner"
    ).withColumn("up_to_value", cumulative_count)

    quantiles = []
    for name, probability in probabilities.items():
        position = col("last_position") * probability
        low, high = (
            F.min(when(col("up_to_value") > index, col("value"))).cast("double")
            for index in (floor(position), ceil(position))
        )
        quantiles.append((low + (high - low) * F.max(position % 1)).alias(name))
    return ranked.groupBy(*group_keys).agg(*quantiles)
