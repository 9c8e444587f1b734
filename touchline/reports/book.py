"""Contract history reports: daily book of business snapshots and cancellations by channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lag,
    median,
    to_date,
    when,
)

from touchline.functions.dates import days_between
from touchline.functions.numbers import AMOUNT_TOTAL_TYPE, sum_amounts, total
from touchline.settings import STATUSES


def active_book_as_of(history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return end-of-day contract counts by status and active premium across the export calendar's date range.

    Each version emits a +1 delta at ``valid_from`` and a -1 delta at ``valid_to``. A running total of the
    daily net deltas gives each day's snapshot without exploding versions into one row per day.
    """
    deltas = history.selectExpr(
        "status",
        "premium",
        "stack(2, to_date(valid_from), 1, to_date(valid_to), -1) AS (as_of, sign)",
    )
    date_range = calendar.agg(
        F.expr("sequence(to_date(min(valid_from)), to_date(max(valid_from))) AS days")
    )
    delta_exprs = {
        "contracts": col("sign"),
        **{status: when(col("status") == status, col("sign")) for status in STATUSES},
        "active_premium": when(col("status") == "active", col("sign") * col("premium")),
    }
    daily_deltas = (
        deltas.filter("as_of IS NOT NULL")
        .unionByName(
            date_range.select(explode("days").alias("as_of")), allowMissingColumns=True
        )
        .groupBy("as_of")
        .agg(*(total(expr).alias(name) for name, expr in delta_exprs.items()))
    )
    snapshots = daily_deltas.withColumns(
        {name: F.sum(name).over(Window.orderBy("as_of")) for name in delta_exprs}
    )
    return snapshots.withColumn(
        "active_premium", col("active_premium").cast(AMOUNT_TOTAL_TYPE)
    )


def cancellations_by_channel(history: DataFrame, mart: DataFrame) -> DataFrame:
    """Return cancellations, reinstatements, median days to cancel and lost premium per last-touch channel.

    Timing and premium metrics include only *observed* cancellations: those preceded by an earlier version
    in the history.
    """
    version_window = Window.partitionBy("conversion_id").orderBy("valid_from")
    with_previous = history.withColumns(
        {
            "observed": lag("valid_from").over(version_window).isNotNull(),
            "premium_before": lag("premium").over(version_window),
            "days": days_between("signed_date", to_date("valid_from")),
        }
    )
    contracts = with_previous.groupBy("conversion_id").agg(
        F.expr(
            "min(struct(valid_from, observed, premium_before, days)) FILTER (WHERE status = 'cancelled') AS lost"
        ),
        F.expr("max(valid_from) FILTER (WHERE status = 'active') AS last_activated"),
    )
    last_touch_channels = mart.filter("is_last_touch").select(
        "conversion_id", col("source").alias("channel")
    )
    return (
        contracts.join(last_touch_channels, "conversion_id", "left")
        .groupBy("channel")
        .agg(
            count("*").alias("contracts"),
            count("lost").alias("cancelled"),
            count_if(col("last_activated") > col("lost.valid_from")).alias(
                "reinstated"
            ),
            count_if("lost.observed").alias("observed"),
            median(when(col("lost.observed"), col("lost.days"))).alias(
                "median_days_to_cancel"
            ),
            sum_amounts("lost.premium_before").alias("lost_premium"),
        )
    )
