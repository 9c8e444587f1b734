"""Performance reports by channel, vertical and monthly lead cohort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count_if, desc, expr, when

from touchline.functions.numbers import percent, ratio, wilson_bounds
from touchline.operators.cohorts import active_premium, has_status
from touchline.operators.reshape import top_rows
from touchline.settings import STATUSES, UNKNOWN


def with_wilson_interval(
    df: DataFrame, successes_col: str, trials_col: str, z: float = 1.96
) -> DataFrame:
    """Add the Wilson confidence interval bounds (95% by default) as ``low_pct`` and ``high_pct``."""
    low, high = wilson_bounds(successes_col, trials_col, z)
    return df.withColumns({"low_pct": low, "high_pct": high})


def unpivot_attribution_models(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot a report's last-touch and first-touch columns into one row per attribution model."""
    stack_expr = "stack(2, 'last touch', conversions, 'first touch', first_touch_conversions) AS (model, conversions)"
    return report.selectExpr(*keys, "leads", stack_expr).withColumn(
        "rate_pct", percent("conversions", "leads")
    )


def channel_performance(mart: DataFrame) -> DataFrame:
    """Return first- and last-touch conversion rates, the last-touch confidence interval and assists per channel."""
    channel_metrics = mart.groupBy(col("source").alias("channel")).agg(
        F.count("*").alias("leads"),
        count_if("is_last_touch").alias("conversions"),
        count_if("is_first_touch").alias("first_touch_conversions"),
        expr("count_if(is_converted AND NOT is_last_touch) AS assists"),
    )
    return with_wilson_interval(channel_metrics, "conversions", "leads").select(
        "channel",
        "leads",
        "conversions",
        percent("conversions", "leads").alias("conversion_rate_pct"),
        "low_pct",
        "high_pct",
        "first_touch_conversions",
        percent("first_touch_conversions", "leads").alias("first_touch_rate_pct"),
        "assists",
    )


def channel_scorecard(mart: DataFrame) -> DataFrame:
    """Return contract counts by status and active premium per lead for each channel."""
    lead_count = F.count("*")
    channel_metrics = mart.groupBy(col("source").alias("channel")).agg(
        lead_count.alias("leads"),
        count_if("is_last_touch").alias("conversions"),
        *(count_if(has_status(status)).alias(status) for status in STATUSES),
        _average_premium(active_premium(), lead_count).alias("active_premium_per_lead"),
        _average_premium(active_premium("is_first_touch"), lead_count).alias(
            "by_first_touch"
        ),
        percent(count_if(has_status("active")), lead_count).alias(
            "active_per_100_leads"
        ),
    )
    return with_wilson_interval(channel_metrics, "active", "leads")


def outcomes_per_100_leads(scorecard: DataFrame) -> DataFrame:
    """Return the outcome breakdown per 100 leads for each known channel in a ``channel_scorecard``."""
    return (
        scorecard.filter(col("channel") != UNKNOWN)
        .withColumn("no_conversion", col("leads") - col("conversions"))
        .unpivot(
            ["channel", "leads"], [*STATUSES, "no_conversion"], "outcome", "lead_count"
        )
        .select(
            "channel",
            "outcome",
            "lead_count",
            percent("lead_count", "leads", None).alias("per_100_leads"),
        )
    )


def vertical_scorecard(mart: DataFrame) -> DataFrame:
    """Return the conversion rate, share of contracts still active and premium metrics per vertical."""
    lead_count = F.count("*")
    conversion_count = count_if("is_last_touch")
    is_active = has_status("active")
    return mart.groupBy("vertical").agg(
        lead_count.alias("leads"),
        conversion_count.alias("conversions"),
        percent(conversion_count, lead_count).alias("conversion_rate_pct"),
        _average_premium(active_premium(), lead_count).alias("active_premium_per_lead"),
        percent(count_if(is_active), conversion_count).alias("still_active_pct"),
        _average_premium(
            active_premium(), F.count(when(is_active, col("premium")))
        ).alias("avg_active_premium"),
    )


def lead_month_cohorts(monthly: DataFrame) -> DataFrame:
    """Return first- and last-touch conversion rates per lead month, with a flag for complete cohorts."""
    monthly_totals = monthly.groupBy("lead_month", "is_complete").agg(
        *(
            F.sum(name).alias(name)
            for name in ("leads", "conversions", "first_touch_conversions")
        )
    )
    by_model = unpivot_attribution_models(monthly_totals, ["lead_month", "is_complete"])
    return by_model.select(
        "lead_month", "model", "is_complete", "leads", "conversions", "rate_pct"
    )


def busiest_cohorts(monthly: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top (vertical, channel, month) cohorts by lead count."""
    return top_rows(
        monthly,
        limit,
        desc("leads"),
        asc_nulls_last("lead_month"),
        "vertical",
        "source",
    )


def _average_premium(premium: Column, count: Column) -> Column:
    return F.round(ratio(premium, count))
