"""Customer mart reports: premium concentration and lifecycle transitions."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc_nulls_last,
    greatest,
    inline,
    lit,
    median,
    struct,
    when,
)

from touchline.functions.numbers import percent, total
from touchline.operators.reshape import combine_aggregates, top_rows
from touchline.settings import CHANNELS

VALUE_COLUMNS = (
    "customer_email",
    "leads",
    "conversions",
    "total_active_premium",
    "has_active_contract",
)
LIFECYCLE_STAGES = (
    "channel",
    "first_conversion",
    "after_first_conversion",
    "later_conversion",
)


def conversion_by_touch_count(customers: DataFrame) -> DataFrame:
    """Return the customer conversion rate by lead count. Bucket 0 holds customers with contracts but no leads."""
    touch_bucket = when(col("leads") < 3, col("leads").cast("string")).otherwise(
        "3 or more"
    )
    counts = customers.groupBy(touch_bucket.alias("touchpoints")).agg(
        count("*").alias("customers"),
        count_if(col("conversions") > 0).alias("converted"),
    )
    return counts.withColumn("converted_pct", percent("converted", "customers"))


def top_customers(customers: DataFrame, limit: int = 8) -> DataFrame:
    """Return the top customers by active premium."""
    return top_rows(
        customers.select(*VALUE_COLUMNS),
        limit,
        desc_nulls_last("total_active_premium"),
        "customer_email",
    )


def value_concentration(
    customers: DataFrame, rank_cutoffs: Sequence[int] = (5, 10)
) -> DataFrame:
    """Return one row with the top N active customers' share of active premium for each N in ``rank_cutoffs``."""
    active_customers = customers.filter("has_active_contract")
    top_premiums = top_customers(active_customers, max(rank_cutoffs)).agg(
        *(
            F.sum(when(col("place") <= n, col("total_active_premium"))).alias(
                f"top_{n}"
            )
            for n in rank_cutoffs
        )
    )
    premiums = combine_aggregates(
        top_premiums,
        active_customers.agg(F.sum("total_active_premium").alias("everyone")),
    )
    return premiums.select(
        *(
            percent(f"top_{n}", "everyone").alias(f"top_{n}_share_pct")
            for n in rank_cutoffs
        )
    )


def customer_summary(customers: DataFrame) -> DataFrame:
    """Return a single-row summary of customer counts, total active premium and premium concentration."""
    totals = customers.agg(
        count("*").alias("customers"),
        count_if(col("conversions") > 0).alias("converted"),
        count_if("has_active_contract").alias("with_active_contract"),
        count_if(col("conversions") > 1).alias("with_several_conversions"),
        F.sum("total_active_premium").alias("total_active_premium"),
    )
    return combine_aggregates(totals, value_concentration(customers))


def return_behaviour(
    customers: DataFrame, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Summarize days to return and channel counts for returning customers, by same or new vertical."""
    return (
        customers.filter("returned_after_contract")
        .groupBy("return_vertical")
        .agg(
            count("*").alias("customers"),
            median("days_to_return").alias("median_days"),
            F.min("days_to_return").alias("fastest_days"),
            F.max("days_to_return").alias("slowest_days"),
            *(
                count_if(col("return_source") == channel).alias(f"via_{channel}")
                for channel in channels
            ),
        )
    )


def lifecycle_segments(customers: DataFrame) -> DataFrame:
    """Customers by acquisition channel, first conversion, kind of return and later conversion."""
    is_converted = col("conversions") > 0
    return_label = (
        when(~col("returned_after_contract"), "no new journey")
        .when(col("return_vertical") == "same", "new journey, same vertical")
        .when(col("return_vertical") == "new", "new journey, new vertical")
        .otherwise("new journey, vertical unknown")
    )
    later_conversion_label = when(col("conversions") > 1, "later conversion").otherwise(
        "no later conversion"
    )
    return customers.groupBy(
        col("acquisition_source").alias("channel"),
        when(is_converted, "conversion")
        .otherwise("no conversion")
        .alias("first_conversion"),
        when(is_converted, return_label).alias("after_first_conversion"),
        when(is_converted, later_conversion_label).alias("later_conversion"),
    ).agg(count("*").alias("customers"))


def lifecycle_flow_edges(
    segments: DataFrame, stages: Sequence[str] = LIFECYCLE_STAGES
) -> DataFrame:
    """Count customers for each transition between nodes in consecutive lifecycle stages."""
    transitions = (
        _transition_struct(number, *pair)
        for number, pair in enumerate(itertools.pairwise(stages), start=1)
    )
    edges = segments.select("customers", inline(array(*transitions))).dropna()
    return edges.groupBy("from_stage", "from_node", "to_node").agg(
        F.sum("customers").alias("customers")
    )


def lifecycle_flow_nodes(edges: DataFrame) -> DataFrame:
    """Compute each node's ``size`` as the greater of its total inflow and outflow."""
    stack_expr = "stack(2, from_stage, from_node, 0L, customers, from_stage + 1, to_node, customers, 0L)"
    flows = edges.selectExpr(f"{stack_expr} AS (stage, node, inflow, outflow)")
    return flows.groupBy("stage", "node").agg(
        greatest(total("inflow"), total("outflow")).alias("size")
    )


def lifecycle_flow(
    segments: DataFrame, stages: Sequence[str] = LIFECYCLE_STAGES
) -> DataFrame:
    """Return weighted edges with source and target node sizes for a lifecycle Sankey diagram."""
    edges = lifecycle_flow_edges(segments, stages)
    nodes = lifecycle_flow_nodes(edges)
    source_nodes = nodes.selectExpr(
        "stage AS from_stage", "node AS from_node", "size AS from_size"
    )
    target_nodes = nodes.selectExpr(
        "stage - 1 AS from_stage", "node AS to_node", "size AS to_size"
    )
    joined = edges.join(source_nodes, ["from_stage", "from_node"]).join(
        target_nodes, ["from_stage", "to_node"]
    )
    return joined.select(*edges.columns, "from_size", "to_size")


def _transition_struct(stage_number: int, source_col: str, target_col: str) -> Column:
    stage = lit(stage_number).cast("bigint")
    return struct(
        stage.alias("from_stage"),
        col(source_col).alias("from_node"),
        col(target_col).alias("to_node"),
    )
