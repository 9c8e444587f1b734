"""Delivery volume and timeliness monitoring, to detect sudden record count drops and late exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    count,
    explode,
    lag,
    lit,
    make_dt_interval,
)

from touchline.functions.numbers import percent
from touchline.schemas import EXPORT_COLUMNS

# Delivery deadline, in local time on the export date.
DUE_HOUR = 6
DUE_ZONE = "Europe/Vienna"


def delivery_audit(
    records: DataFrame,
    deliveries: DataFrame,
    due_hour: int = DUE_HOUR,
    due_zone: str = DUE_ZONE,
) -> DataFrame:
    """Report file and record counts, volume change and lateness per delivery and export, including missing exports."""
    file_stats = records.groupBy("delivery_id", "export_name", "file_id").agg(
        (count("*") - 1).alias("records")
    )
    counts = file_stats.groupBy("delivery_id", "export_name").agg(
        count("*").alias("file_count"), F.sum("records").alias("record_count")
    )
    expected = deliveries.withColumn("export_name", explode(lit(list(EXPORT_COLUMNS))))
    exports = expected.join(counts, ["delivery_id", "export_name"], "left").fillna(
        0, ["file_count", "record_count"]
    )

    changes = with_change_between_runs(exports, "export_name", "record_count")
    metric_cols = "file_count", "record_count", "previous_count", "change_pct"
    return changes.select(
        "delivery_id",
        "export_name",
        *metric_cols,
        is_late(due_hour, due_zone).alias("is_late"),
    )


def is_late(due_hour: int = DUE_HOUR, due_zone: str = DUE_ZONE) -> Column:
    """Return a boolean column indicating whether a delivery arrived after its deadline."""
    local_deadline = col("export_date").cast("timestamp_ntz") + make_dt_interval(
        hours=lit(due_hour)
    )
    return col("arrived_at") > convert_timezone(
        lit(due_zone), lit("UTC"), local_deadline
    )


def with_change_between_runs(
    counts: DataFrame, partition_col: str, count_col: str
) -> DataFrame:
    """Add ``previous_count`` and ``change_pct`` to a DataFrame with one count per delivery and ``partition_col``."""
    previous_count = lag(count_col).over(
        Window.partitionBy(partition_col).orderBy("arrived_at", "delivery_id")
    )
    change_pct = percent(col(count_col) - col("previous_count"), "previous_count", None)
    return counts.withColumn("previous_count", previous_count).withColumn(
        "change_pct", change_pct
    )
