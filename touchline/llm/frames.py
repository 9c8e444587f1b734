"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    forall,
    greatest,
    lit,
    log2,
    row_number,
    sequence,
    size,
    spark_partition_id,
    transform,
    when,
)

from touchline.functions.quoting import identifier
from touchline.llm.batches import BATCH_BYTES
from touchline.sources.scratch import materialize

# About 50 MB as a hash table with two numeric columns.
MAX_BROADCAST_ROWS = 1_000_000

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains a dot."""
    return col(identifier(name))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already configures a size.

    Spark's default is 64 MB. The JVM and Python each hold several copies of a batch, all off-heap.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, BATCH_BYTES)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialized ID table if it is small, to avoid shuffling the texts it is joined to."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def with_position(df: DataFrame, order: Column) -> DataFrame:
    """Add ``position``, a zero-based row number in the given order, without a single-partition sort of all rows."""
    # Range boundaries are sampled, so materialize the partitions before counting their rows.
    partitioned = materialize(
        df.repartitionByRange(order).withColumn("_range", spark_partition_id())
    )
    preceding_rows = F.sum("count").over(Window.orderBy("_range")) - col("count")
    offsets = (
        partitioned.groupBy("_range")
        .count()
        .select("_range", preceding_rows.alias("position"))
    )
    local_index = row_number().over(Window.partitionBy("_range").orderBy(order)) - 1
    return (
        partitioned.join(offsets, "_range")
        .withColumn("position", col("position") + local_index)
        .drop("_range")
    )


def is_finite_vector(vector: Column) -> Column:
    """Check whether a vector is non-null and contains only finite numbers. Never returns null."""
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    return coalesce(is_finite, lit(False))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's running aggregate (e.g. sum or max). Stride doubling is O(n log n); appending is O(n^2)."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))
        return aggregate(
            transform(exponents, lambda e: F.pow(2, e).cast("int")), array, scan_step
        )

    return let(values, scan)
