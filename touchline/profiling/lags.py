"""Profile the timing of a person's leads before and after signing, to justify the attribution window.

A *pair* is a contract with a known product and any lead for the same person and product dated on or before
signing; its *lag* is the days between them. A pair is *linked* if the contract references that lead. Pairs are
counted from daily aggregates and never materialized, because one shared email address can produce billions.

``links`` is the output of ``link_with_lead_details``, and ``leads`` contains the merged leads.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    median,
    struct,
)

from touchline.functions.dates import days_between
from touchline.functions.numbers import total
from touchline.operators.linking import PERSON_PRODUCT_KEYS, is_traceable
from touchline.operators.reshape import combine_aggregates, union_tables
from touchline.operators.skew import skew_safe_join
from touchline.operators.timeline import (
    RangeAggregate,
    range_aggregates_by_day,
    with_range_aggregates,
)

# In days: two and four weeks, the default window, both sides of the eight-week boundary, and two long windows.
CANDIDATE_WINDOWS = (14, 28, 40, 55, 56, 70, 120)


def estimate_attribution_window(links: DataFrame, leads: DataFrame) -> DataFrame:
    """Summarize the lags of linked pairs. The maximum lag is the smallest window covering every linked lead."""
    linked_stats = _linked_lags(links).agg(
        count("*").alias("linked_pairs"),
        F.min("lag").alias("min_days"),
        median("lag").alias("median_days"),
        F.max("lag").alias("window_days"),
    )
    return combine_aggregates(
        linked_stats, _count_pairs(links, leads, {"pairs": None})
    ).selectExpr(
        "linked_pairs",
        "pairs - linked_pairs AS other_pairs",
        "min_days",
        "median_days",
        "window_days",
    )


def window_sensitivity(
    links: DataFrame, leads: DataFrame, windows: Sequence[int] = CANDIDATE_WINDOWS
) -> DataFrame:
    """Count the linked and other pairs within each candidate window."""
    linked_counts = _linked_lags(links).agg(
        *(count_if(col("lag") <= days).alias(f"linked_{days}") for days in windows)
    )
    totals = combine_aggregates(
        linked_counts,
        _count_pairs(links, leads, {f"all_{days}": -days for days in windows}),
    )
    stack_args = ", ".join(
        f"{days}L, linked_{days}, all_{days} - linked_{days}" for days in windows
    )
    return totals.selectExpr(
        f"stack({len(windows)}, {stack_args}) AS (window_days, linked_pairs, other_pairs)"
    )


def lead_lags(links: DataFrame, leads: DataFrame) -> DataFrame:
    """Count ``pairs`` per ``lag`` and ``lead_kind`` (linked or other).

    Joins daily aggregates and multiplies their counts, so the number of distinct dates bounds the work per person.
    """
    daily_contracts = (
        _filter_traceable(links)
        .groupBy(*PERSON_PRODUCT_KEYS, "signed_date")
        .agg(count("*").alias("contracts"))
    )
    daily_leads = leads.groupBy(*PERSON_PRODUCT_KEYS, "lead_date").agg(
        count("*").alias("leads")
    )
    pair_counts = (
        daily_leads.join(daily_contracts, list(PERSON_PRODUCT_KEYS))
        .filter("lead_date <= signed_date")
        .select(
            days_between("lead_date", "signed_date").alias("lag"),
            expr("leads * contracts AS pairs"),
        )
    )
    by_lag = (
        union_tables([pair_counts, _linked_lags(links).withColumn("linked", lit(1))])
        .groupBy("lag")
        .agg(
            count("linked").alias("linked"),
            (F.sum("pairs") - count("linked")).alias("other"),
        )
    )
    return by_lag.unpivot("lag", ["linked", "other"], "lead_kind", "pairs").filter(
        "pairs > 0"
    )


def lag_histogram(lags: DataFrame, bin_width: int = 5) -> DataFrame:
    """Bin ``lead_lags`` output, by default into 1-5 days, 6-10 days and so on. Lag 0 gets its own bin."""
    upper_bound = ceil(col("lag") / bin_width) * bin_width
    bounds = greatest(upper_bound - bin_width + 1, lit(0)).alias(
        "from_days"
    ), upper_bound.alias("to_days")
    return lags.groupBy(*bounds, "lead_kind").agg(F.sum("pairs").alias("pairs"))


def leads_after_linked(links: DataFrame, leads: DataFrame) -> DataFrame:
    """Return contracts with leads after the linked lead and on or before signing, with the latest such lead.

    ``later_leads`` is the person's cumulative lead count at signing minus the count at the linked lead date.
    """
    contracts = _filter_traceable(links).filter("linked_lead_date < signed_date")
    endpoints = contracts.withColumn(
        "day", explode(array("linked_lead_date", "signed_date"))
    )
    cumulative_aggs = {
        "leads": RangeAggregate.count(end=0),
        "latest": RangeAggregate(F.max, struct("lead_date", "lead_id"), end=0),
    }
    return (
        with_range_aggregates(
            endpoints, "day", leads, "lead_date", PERSON_PRODUCT_KEYS, cumulative_aggs
        )
        .fillna(0, ["leads"])
        .groupBy(
            "conversion_id",
            col("lead_id").alias("linked_lead_id"),
            "linked_lead_date",
            "signed_date",
        )
        .agg(
            (F.max("leads") - F.min("leads")).alias("later_leads"),
            max_by("latest.lead_id", "day").alias("latest_lead_id"),
            F.max("latest.lead_date").alias("latest_lead_date"),
        )
        .filter("later_leads > 0")
    )


def days_to_next_lead(links: DataFrame, leads: DataFrame) -> DataFrame:
    """Find each contract's first lead for the same person and product after the signing date, if any."""
    next_lead_aggs = {
        "next": RangeAggregate(F.min, struct("lead_date", "lead_id"), start=1)
    }
    contracts = _filter_traceable(links)
    by_day = range_aggregates_by_day(
        contracts,
        "signed_date",
        leads,
        "lead_date",
        PERSON_PRODUCT_KEYS,
        next_lead_aggs,
    )
    return skew_safe_join(
        contracts,
        by_day.filter("next IS NOT NULL"),
        [*PERSON_PRODUCT_KEYS, "signed_date"],
        "inner",
    ).select(
        "conversion_id",
        col("next.lead_id").alias("next_lead_id"),
        days_between("signed_date", "next.lead_date").alias("days_to_next_lead"),
    )


def next_lead_summary(next_leads: DataFrame) -> DataFrame:
    """Return the count, minimum and median of ``days_to_next_lead``."""
    return next_leads.agg(
        count("*").alias("contracts"),
        F.min("days_to_next_lead").alias("min_days"),
        median("days_to_next_lead").alias("median_days"),
    )


def _filter_traceable(links: DataFrame) -> DataFrame:
    return links.filter(is_traceable("signed_date"))


def _linked_lags(links: DataFrame) -> DataFrame:
    linked_pairs = _filter_traceable(links).filter(
        "email = linked_lead_email AND linked_lead_date <= signed_date"
    )
    return linked_pairs.select(
        days_between("linked_lead_date", "signed_date").alias("lag")
    )


def _count_pairs(
    links: DataFrame, leads: DataFrame, start_offsets: Mapping[str, int | None]
) -> DataFrame:
    """Return one row with a pair count per named range, from its start offset in days up to the signing date."""
    measures = {
        name: RangeAggregate.count(start, 0) for name, start in start_offsets.items()
    }
    by_day = range_aggregates_by_day(
        _filter_traceable(links),
        "signed_date",
        leads,
        "lead_date",
        PERSON_PRODUCT_KEYS,
        measures,
    )
    return by_day.agg(
        *(total(col("row_count") * col(name)).alias(name) for name in measures)
    )
