"""Reports on the lead mart: conversion rates, time to sign and unconverted leads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, desc_nulls_last, when

from touchline.functions.numbers import percent
from touchline.operators.cohorts import has_status
from touchline.operators.reshape import top_rows
from touchline.operators.skew import find_rows_with_duplicate_keys


def conversion_overview(mart: DataFrame) -> DataFrame:
    """Return a single-row summary of lead counts, contract counts and the conversion rate."""
    lead_count = F.count("*")
    contract_count = count_if("is_last_touch")
    return mart.agg(
        lead_count.alias("leads"),
        count_if("is_converted").alias("converted_leads"),
        count_if(~col("is_converted")).alias("not_converted"),
        contract_count.alias("contracts"),
        count_if(has_status("active")).alias("active_contracts"),
        percent(contract_count, lead_count).alias("conversion_rate_pct"),
    )


def conversion_funnel(mart: DataFrame) -> DataFrame:
    """Return one row per funnel stage: leads, contracts and active contracts."""
    stages = "1L, 'leads', leads, 2L, 'contracts', contracts, 3L, 'active contracts', active_contracts"
    return conversion_overview(mart).selectExpr(
        f"stack(3, {stages}) AS (stage_no, stage, row_count)"
    )


def rate_without_pending(mart: DataFrame) -> DataFrame:
    """Compare the conversion rate for all signed contracts with the rate for active and cancelled ones only."""
    lead_count = F.count("*")
    conversion_count = count_if("is_last_touch")
    non_pending_count = count_if(has_status("active") | has_status("cancelled"))
    return mart.agg(
        lead_count.alias("leads"),
        conversion_count.alias("conversions"),
        percent(conversion_count, lead_count).alias("conversion_rate_pct"),
        non_pending_count.alias("conversions_without_pending"),
        percent(non_pending_count, lead_count).alias(
            "conversion_rate_without_pending_pct"
        ),
    )


def time_to_sign_by_channel(mart: DataFrame) -> DataFrame:
    """Return the average days from first and last touch to signing, grouped by the channel of that touch."""

    def avg_days_to_sign(touch_flag_col: str) -> Column:
        return F.round(avg(when(col(touch_flag_col), col("days_to_sign"))), 1)

    return (
        mart.filter("is_converted")
        .groupBy(col("source").alias("channel"))
        .agg(
            count_if("is_first_touch").alias("first_touches"),
            avg_days_to_sign("is_first_touch").alias("days_from_first_touch"),
            count_if("is_last_touch").alias("last_touches"),
            avg_days_to_sign("is_last_touch").alias("days_from_last_touch"),
        )
    )


def multi_touch_conversions(mart: DataFrame) -> DataFrame:
    """Return all touchpoints for contracts with more than one touchpoint."""
    columns = [
        "conversion_id",
        "lead_id",
        "lead_date",
        "source",
        "is_first_touch",
        "is_last_touch",
        "premium",
    ]
    return find_rows_with_duplicate_keys(mart, "conversion_id", "touchpoints").select(
        *columns
    )


def follow_up_leads(mart: DataFrame, count: int = 10) -> DataFrame:
    """Return the most recent unconverted leads."""
    unconverted_df = mart.filter("NOT is_converted").select(
        "lead_id", "lead_date", "vertical", "source", "email"
    )
    return top_rows(unconverted_df, count, desc_nulls_last("lead_date"), "lead_id")


def preview_rows(mart: DataFrame, count: int = 5) -> DataFrame:
    """Return the rows with the lowest lead IDs as a preview of the mart."""
    return top_rows(mart, count, "lead_id", "conversion_id")
