"""Monthly cohort mart: conversion and premium metrics by lead creation month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, last_day, when

from touchline.functions.numbers import sum_amounts, ratio
from touchline.settings import WINDOW_DAYS

COHORT_KEYS = ("vertical", "source", "lead_month")


def data_cutoff(mart: DataFrame) -> Column:
    """Return the last date with known outcomes: the latest signing date of any attributed contract."""
    return mart.agg(F.max("signed_date")).scalar()


def is_complete(
    last_lead_date: Column | str, cutoff: Column, window_days: int
) -> Column:
    """Check whether a lead's attribution window has closed by the cutoff. Null if either date is null."""
    return datediff(cutoff, last_lead_date) >= window_days


def has_status(status: str, touch_column: str = "is_last_touch") -> Column:
    """Check whether a contract with the given status is attributed to the mart row."""
    return col(touch_column) & (col("contract_status") == status)


def active_premium(touch_column: str = "is_last_touch") -> Column:
    """Sum the premiums of active contracts attributed to a group of mart rows, or return 0 if there are none."""
    return sum_amounts(when(has_status("active", touch_column), col("premium")))


def cohort_totals(mart: DataFrame, *within: str) -> DataFrame:
    """Aggregate additive measures and the latest ``signed_date`` per cohort and ``within`` group in one pass."""
    return mart.groupBy(*COHORT_KEYS, *within).agg(
        count("*").alias("leads"),
        count_if("is_last_touch").alias("conversions"),
        active_premium().alias("active_premium"),
        count_if("is_first_touch").alias("first_touch_conversions"),
        active_premium("is_first_touch").alias("first_touch_active_premium"),
        F.max("signed_date").alias("signed_date"),
    )


def cohort_kpis(
    totals: DataFrame, window_days: int = WINDOW_DAYS, cutoff: Column | None = None
) -> DataFrame:
    """Add conversion rates and ``is_complete`` to ``cohort_totals``. The cutoff defaults to ``data_cutoff``."""
    cutoff = data_cutoff(totals) if cutoff is None else cutoff
    return totals.select(
        *COHORT_KEYS,
        "leads",
        "conversions",
        ratio("conversions", "leads").alias("conversion_rate"),
        "active_premium",
        "first_touch_conversions",
        ratio("first_touch_conversions", "leads").alias("first_touch_conversion_rate"),
        "first_touch_active_premium",
        is_complete(last_day("lead_month"), cutoff, window_days).alias("is_complete"),
    )


def monthly_cohort_kpis(
    mart: DataFrame, window_days: int = WINDOW_DAYS, cutoff: Column | None = None
) -> DataFrame:
    """Compute lead counts and first- and last-touch KPIs per vertical, channel and month.

    Contracts are counted by lead month rather than signing month, so conversion rates never exceed 1.
    """
    return cohort_kpis(cohort_totals(mart), window_days, cutoff)
