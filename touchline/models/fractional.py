"""Rule-based attribution models that split each contract's credit across its touchpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from touchline.functions.numbers import total
from touchline.functions.ordering import nulls_last_key


def fractional_attribution(mart: DataFrame, endpoint_weight: float = 0.4) -> DataFrame:
    """Compute conversions and active premium per channel for the first-touch, last-touch, linear and position models.

    The position-based model gives ``endpoint_weight`` to each of the first and last touches and splits the rest
    across the middle ones. Touchpoints are pre-aggregated by contract and channel to avoid sorting long journeys.
    """
    sort_key = nulls_last_key("lead_date", "lead_id")
    channel_stats = (
        mart.filter("is_converted")
        .groupBy("conversion_id", col("source").alias("channel"))
        .agg(
            count("*").alias("touches"),
            F.min(sort_key).alias("earliest"),
            F.max(sort_key).alias("latest"),
            expr(
                "double(max(premium) FILTER (WHERE contract_status = 'active')) AS premium"
            ),
        )
    )
    contract_window = Window.partitionBy("conversion_id")
    with_endpoints = channel_stats.withColumns(
        {
            "length": F.sum("touches").over(contract_window),
            "first": (col("earliest") == F.min("earliest").over(contract_window)).cast(
                "double"
            ),
            "last": (col("latest") == F.max("latest").over(contract_window)).cast(
                "double"
            ),
        }
    )
    touches = col("touches")
    journey_length = col("length")
    endpoint_touches = col("first") + col("last")
    u_shaped = endpoint_weight * endpoint_touches + (1 - 2 * endpoint_weight) * (
        touches - endpoint_touches
    ) / (journey_length - 2)
    return (
        with_endpoints.withColumns(
            {
                "linear": touches / journey_length,
                "position": when(journey_length > 2, u_shaped).otherwise(
                    touches / journey_length
                ),
            }
        )
        .unpivot(
            ["channel", "premium"],
            ["first", "last", "linear", "position"],
            "model",
            "credit",
        )
        .groupBy("model", "channel")
        .agg(
            F.sum("credit").alias("conversions"),
            total(col("credit") * col("premium")).alias("active_premium"),
        )
    )
