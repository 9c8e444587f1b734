"""Kaplan-Meier estimate of the cumulative conversion rate by lead age."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, product, when

from touchline.functions.dates import days_between
from touchline.functions.numbers import ratio, total
from touchline.operators.cohorts import data_cutoff
from touchline.settings import WINDOW_DAYS
from touchline.sources.scratch import materialize


def conversion_maturity_curve(
    mart: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute leads at risk, conversions and the cumulative conversion rate per channel and age in days.

    A lead converts when it is a contract's last touch. Unconverted leads are right-censored at the data
    cutoff, so recent leads do not bias the rate downwards. The mart is scanned once.
    """
    leads = mart.groupBy("lead_id", "source", "lead_date").agg(
        expr(
            "min(days_to_sign) FILTER (WHERE is_last_touch AND days_to_sign >= 0) AS converted_at"
        ),
        F.max("signed_date").alias("signed_date"),
    )
    lead_counts = materialize(
        leads.groupBy(col("source").alias("channel"), "lead_date", "converted_at").agg(
            count("*").alias("leads"), F.max("signed_date").alias("signed_date")
        )
    )
    age_at_cutoff = days_between("lead_date", data_cutoff(lead_counts))
    observed = lead_counts.withColumn("age_at_cutoff", age_at_cutoff).filter(
        "age_at_cutoff >= 0"
    )
    age = col("age_days")
    risk_table = (
        observed.withColumn("age_days", expr(f"explode(sequence(0L, {window_days}L))"))
        .groupBy("channel", "age_days")
        .agg(
            total(
                when(coalesce("converted_at", "age_at_cutoff") >= age, col("leads"))
            ).alias("at_risk"),
            total(when(col("converted_at") == age, col("leads"))).alias("conversions"),
        )
    )
    survival = product(1 - ratio("conversions", "at_risk")).over(
        Window.partitionBy("channel").orderBy(age)
    )
    return risk_table.withColumn("cumulative_rate", 1 - survival)
