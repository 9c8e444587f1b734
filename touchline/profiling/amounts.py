"""Profile amount columns for cast failures, summary statistics and invalid values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, stddev_samp, when

from touchline.functions.numbers import (
    parse_amount,
    sum_amounts,
    parse_plain_amount,
    ratio,
)
from touchline.functions.text import non_blank
from touchline.operators.quantiles import exact_quantiles
from touchline.operators.skew import skew_safe_join
from touchline.operators.staging import clean_conversions
from touchline.settings import DEFAULTS, Settings
from touchline.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def numeric_cast_loss(raw_df: DataFrame, column: str) -> DataFrame:
    """Count and sum the values that a cast without decimal comma support would silently turn into null."""
    text = col("text")
    parsed = raw_df.select(non_blank(column).alias("text")).withColumns(
        {"plain": parse_plain_amount(text), "repaired": parse_amount(text)}
    )
    present_count = count("text")
    plain_count = count("plain")
    repaired_count = count("repaired")
    return parsed.agg(
        present_count.alias("present"),
        (present_count - plain_count).alias("lost_by_plain"),
        (present_count - repaired_count).alias("still_failing"),
        (repaired_count - plain_count).alias("recovered"),
        sum_amounts(when(col("plain").isNull(), col("repaired"))).alias(
            f"recovered_{column}"
        ),
    )


def numeric_summary(df: DataFrame, column: str, by: str) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles, per group and overall."""
    group_keys = ["is_total", by]
    exploded = df.select(
        by, col(column).alias("value"), explode(lit([False, True])).alias("is_total")
    )
    values = exploded.withColumn(by, when(~col("is_total"), col(by)))
    frequencies = (
        values.groupBy(*group_keys, "value")
        .agg(count("value").alias("frequency"))
        .filter("frequency > 0")
    )
    quartiles = exact_quantiles(materialize(frequencies), group_keys, QUARTILES)

    total_placeholder = df.sparkSession.sql(
        "SELECT true AS is_total"
    )  # Ensures a total row for empty input.
    stats = (
        values.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            count("value").alias("count"),
            ratio(F.sum("value"), count("value")).alias("mean"),
            stddev_samp("value").alias("stddev"),
            F.min("value").alias("minimum"),
            F.max("value").alias("maximum"),
        )
    )
    return skew_safe_join(stats, quartiles, group_keys).select(
        *group_keys, "count", "mean", "stddev", "minimum", *QUARTILES, "maximum"
    )


def premium_exceptions(
    raw_conversions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every raw contract row with a missing, unparseable or negative premium, including the raw value."""
    cleaned = clean_conversions(
        raw_conversions.withColumn("raw_premium", col("premium")), settings
    )
    problem = (
        when(non_blank("raw_premium").isNull(), "missing")
        .when(col("premium").isNull(), "unreadable")
        .otherwise("negative")
    )
    exceptions = cleaned.filter("coalesce(premium < 0, true)")
    return exceptions.select(
        "conversion_id",
        "lead_id",
        "status",
        "premium",
        "raw_premium",
        problem.alias("problem"),
    )
