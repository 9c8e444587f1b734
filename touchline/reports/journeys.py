"""Reports on the journey mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, median, struct

from touchline.operators.reshape import top_rows


def rank_by_length(journeys: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top journeys by touchpoint count, keeping all columns and adding the rank as ``place``."""
    tiebreakers = (
        asc_nulls_last(name)
        for name in ("first_touch_date", "journey_id", "conversion_id")
    )
    return top_rows(journeys, limit, desc("touchpoints"), *tiebreakers)


def longest_journeys(journeys: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top journeys by touchpoint count, with their full channel paths."""
    return rank_by_length(journeys, limit).select(
        "place",
        "journey_id",
        "customer_email",
        "vertical",
        "first_touch_date",
        "touchpoints",
        "path",
        "is_converted",
        "contract_status",
        "days_to_convert",
        "is_complete",
    )


def conversion_paths(journeys: DataFrame) -> DataFrame:
    """Return the conversion count and median days to convert for each channel path."""
    return (
        journeys.filter("is_converted")
        .groupBy(col("path").alias("conversion_path"))
        .agg(
            count("*").alias("conversions"),
            median("days_to_convert").alias("median_days_to_convert"),
        )
    )


def follow_up_mailing_list(journeys: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per email address with an open journey, including details of the latest open journey."""
    latest_journey = F.max(
        struct("last_touch_date", "journey_id", "vertical", "last_touch_source")
    )
    recipients = (
        journeys.filter("NOT is_complete")
        .groupBy("customer_email")
        .agg(
            count("*").alias("open_journeys"),
            F.sum("touchpoints").alias("open_leads"),
            *(
                latest_journey[name].alias(name)
                for name in ("last_touch_date", "vertical", "last_touch_source")
            ),
        )
    )
    return recipients.join(
        customers.select("customer_email", "leads", "has_active_contract"),
        "customer_email",
    )
