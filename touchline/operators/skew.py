"""Utilities for handling data skew caused by hot keys, such as a placeholder email address."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from touchline.operators.reshape import union_tables
from touchline.sources.tables import create_control_table

# Session config: the row count above which a key is salted. It affects query plans, never results.
HOT_KEY_ROWS_CONF = "spark.touchline.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = "50000"

MAX_HOT_KEYS = 100_000
MAX_SALT_BUCKETS = 20_000
_SAMPLED_ROWS_PER_BUCKET = 100


@dataclass(frozen=True)
class HotKeys:
    """Key values that are too frequent for one task. ``slices`` maps each to its number of salt buckets."""

    slices: dict[object, int] = field(default_factory=dict)
    # Sampling fraction used for detection. It yields about 100 rows per salt bucket.
    sample_fraction: float = 1.0

    @classmethod
    def find(cls, key: str, *dfs: DataFrame, can_spill: bool = False) -> HotKeys:
        """Detect hot keys across the combined DataFrames, using a sample that only affects the query plan.

        For an operator that ``can_spill``, a key is hot only if it also exceeds the average partition size.
        Only the ``MAX_HOT_KEYS`` most frequent keys are kept, which bounds the broadcast size. Any other key has
        less than ``1 / MAX_HOT_KEYS`` of the rows and is processed without salting.
        """
        spark = dfs[0].sparkSession
        threshold = _get_hot_key_threshold(spark)
        bucket_size = min(threshold, _SAMPLED_ROWS_PER_BUCKET)
        fraction = bucket_size / threshold

        sample = union_tables(df.select(key).sample(fraction, seed=0) for df in dfs)
        # Null keys get a count of 0, so the only null left after filtering is the rollup's grand total.
        counts = sample.rollup(key).agg(count(key).alias("_rows"))
        frequent = dict(
            counts.filter(col("_rows") > bucket_size)
            .orderBy(desc("_rows"))
            .take(MAX_HOT_KEYS + 1)
        )
        avg_partition_size = frequent.pop(None, 0) / _get_shuffle_partitions(spark)
        hot = {
            value: n
            for value, n in frequent.items()
            if not can_spill or n > avg_partition_size
        }
        return cls(
            {
                value: min(math.ceil(n / bucket_size), MAX_SALT_BUCKETS)
                for value, n in hot.items()
            },
            fraction,
        )

    def __bool__(self) -> bool:
        return bool(self.slices)

    def with_slices(self, df: DataFrame, key: str) -> DataFrame:
        """Add the salt bucket count as ``slices`` (1 for non-hot keys), without shuffling ``df``."""
        if not self:
            return df.withColumn("slices", lit(1))
        schema = f"`{key}` {df.schema[key].dataType.simpleString()}, slices int"
        bucket_counts = create_control_table(
            df.sparkSession, self.slices.items(), schema
        )
        return df.join(broadcast(bucket_counts), key, "left").fillna(1, ["slices"])


def preaggregate_hot_keys(
    df: DataFrame, key: str, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Pre-aggregate rows with hot or null keys using ``aggregate``, so that every key fits in one task.

    All other rows pass through unchanged and avoid the aggregation's shuffle.
    """
    annotated = HotKeys.find(key, df).with_slices(df, key)
    is_hot = (col("slices") > 1) | col(key).isNull()
    non_hot_df, hot_df = (
        annotated.filter(condition).select(*df.columns)
        for condition in (~is_hot, is_hot)
    )
    return non_hot_df.unionByName(aggregate(hot_df))


def sample_for_planning(df: DataFrame) -> DataFrame:
    """Sample enough rows to detect frequent values. Use the sample to choose a plan, never to compute results."""
    return df.sample(
        min(1.0, _SAMPLED_ROWS_PER_BUCKET / _get_hot_key_threshold(df.sparkSession)),
        seed=0,
    )


def prepare_for_aggregation(
    df: DataFrame,
    key: str,
    shuffle: Callable[[DataFrame, str], DataFrame] | None = None,
) -> DataFrame:
    """Drop null keys and, unless a key is hot, repartition by ``key`` ahead of a high-cardinality aggregation.

    When few rows share a key, the input rows are cheaper to shuffle than their wider partial aggregates.
    If given, ``shuffle`` replaces the plain ``repartition``.
    """
    non_null_df = df.filter(col(key).isNotNull())
    if HotKeys.find(key, df):
        return non_null_df
    return shuffle(non_null_df, key) if shuffle else non_null_df.repartition(key)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Tables that grow with the data must not be collected on the driver for a broadcast."""
    return df.hint("merge")


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to ``lookup_df``, which has few rows per key.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a shuffle
    and nothing downstream relies on the join's partitioning. A table that was just aggregated by the
    join keys violates this, which leaves the hot key in one task. Null-safe equality hashes
    differently from grouping, so the join gets its own shuffles, which AQE can split.

    Null keys match each other. Filter them out of ``lookup_df`` if they should not match.
    """
    key_aliases = {name: f"_key_{name}" for name in keys}
    join_condition = expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def skew_safe_semi_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose join key occurs in ``other_df``. Either side may be skewed."""
    return skew_safe_join(df, other_df.select(*keys).distinct(), keys, "semi")


def find_rows_with_duplicate_keys(df: DataFrame, key: str, count_col: str) -> DataFrame:
    """Return every row whose non-null key occurs more than once, with the key's row count in ``count_col``."""
    duplicate_keys = (
        df.groupBy(key).agg(count(key).alias(count_col)).filter(col(count_col) > 1)
    )
    return skew_safe_join(
        df.filter(col(key).isNotNull()), duplicate_keys, [key], "inner"
    )


def repeat_rows(df: DataFrame, count_col: str, per_task: int = 10_000) -> DataFrame:
    """Replicate each row ``count_col`` times (must be at least 1). Large counts are split across tasks."""
    chunks = df.withColumn("_from", explode(sequence(lit(1), count_col, lit(per_task))))
    copy_ids = sequence("_from", least(count_col, col("_from") + per_task - 1))
    return (
        repartition_for_fan_out(chunks, *chunks.columns)
        .withColumn("_copy", explode(copy_ids))
        .drop(count_col, "_from", "_copy")
    )


def repartition_for_fan_out(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition ahead of a fan-out. The explicit partition count stops AQE from coalescing by input size."""
    return df.repartition(_get_shuffle_partitions(df.sparkSession), *keys)


def assign_salt(*id_cols: Column | str) -> Column:
    """Assign a row a salt in ``[0, slices)``, using a hash so that retries are deterministic."""
    return pmod(xxhash64(*id_cols), "slices")


def explode_salts() -> Column:
    """Replicate a row once for each salt in ``[0, slices)``."""
    return explode(sequence(lit(0).cast("bigint"), col("slices") - 1))


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, _DEFAULT_HOT_KEY_ROWS))


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
