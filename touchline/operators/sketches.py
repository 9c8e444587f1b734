"""Approximate aggregations using fixed-size sketches, for tables where exact results are too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
)

from touchline.functions.dates import month_start
from touchline.functions.numbers import AMOUNT_TYPE
from touchline.operators.cleaning import fill_unknown

PERCENTILE_POINTS = (1, 25, 50, 75, 99)

# 2^15 registers give a standard error of 0.6%.
_HLL_PRECISION = 15
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# Frequent-item sketches are first merged into this many groups, so that no single task merges them all.
_SKETCH_GROUPS = 256


def reach_sketches(staged_leads: DataFrame) -> DataFrame:
    """Return the lead row count and a HyperLogLog sketch of email addresses per month and channel."""
    return (
        fill_unknown(staged_leads, ["source"])
        .groupBy(month_start("created_at").alias("lead_month"), "source")
        .agg(
            count("email").alias("lead_rows"),
            hll_sketch_agg("email", _HLL_PRECISION).alias("addresses"),
        )
        .filter("lead_month IS NOT NULL AND lead_rows > 0")
    )


def distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers over a cube of month and channel. A null dimension marks a total.

    Needs only the output of ``reach_sketches``, which may come from any number of separate loads.
    """
    return sketches.cube("lead_month", "source").agg(
        F.sum("lead_rows").alias("lead_rows"),
        hll_sketch_estimate(hll_union_agg("addresses")).alias("customers"),
    )


def premium_quantiles(
    conversions: DataFrame, percentiles: Sequence[int] = PERCENTILE_POINTS
) -> DataFrame:
    """Compute approximate premium percentiles per status. Results are observed values, not interpolated."""
    cents = (col("premium") * 100).cast("bigint")
    estimates = percentile_approx(
        cents, [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    by_status = conversions.groupBy("status").agg(
        count("premium").alias("premiums"), estimates.alias("cents")
    )
    return by_status.select(
        "status", "premiums", posexplode("cents").alias("index", "cents")
    ).select(
        "status",
        lit(list(percentiles))[col("index")].cast("bigint").alias("percentile_point"),
        "premiums",
        (col("cents").cast("decimal(12,0)") / 100).cast(AMOUNT_TYPE).alias("premium"),
    )


def heavy_hitter_addresses(
    staged_leads: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return all email addresses found in at least ``min_share`` of the lead rows, and none below half that share.

    Builds frequent-item sketches in a single scan, without shuffling by address. A sketch that tracks ``m`` items
    has a count error below ``4 / m`` of all rows, here a fifth of ``min_share``, so a threshold of three quarters
    of ``min_share`` satisfies both bounds.
    """
    max_tracked = round(20 / min_share)
    top_k = round(2 / min_share)
    agg_exprs = (
        count("email").alias("rows"),
        expr(
            f"approx_top_k_accumulate(email, {max_tracked}) FILTER (WHERE email IS NOT NULL) AS sketch"
        ),
    )
    partials = (
        staged_leads.groupBy(spark_partition_id() % _SKETCH_GROUPS)
        .agg(*agg_exprs)
        .select("rows", "sketch")
    )
    # Combining requires at least one sketch, so add an empty one in case the input has no rows.
    sketches = partials.union(staged_leads.filter("false").agg(*agg_exprs))
    merged = sketches.selectExpr(
        "sum(rows) AS total_rows",
        f"approx_top_k_combine(sketch, {max_tracked}) AS sketch",
    )
    items = merged.selectExpr(
        "total_rows",
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (email, lead_rows)",
    )
    heavy_hitters = items.filter(
        col("lead_rows") >= col("total_rows") * (0.75 * min_share)
    )
    return heavy_hitters.select("email", "lead_rows", "total_rows")
