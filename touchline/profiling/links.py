"""Profile contract-to-lead links, including ambiguous matches.

``links`` is the output of ``link_with_lead_details``, and ``leads`` contains the merged leads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, min_by, struct, when

from touchline.functions.ordering import nulls_last_key
from touchline.operators.linking import MATCHED, PERSON_PRODUCT_KEYS, is_traceable
from touchline.operators.reshape import with_literal_columns, union_tables
from touchline.operators.timeline import (
    RangeAggregate,
    find_pairs_within_days,
    with_range_aggregates,
)
from touchline.profiling.duplicates import group_size_distribution
from touchline.settings import UNKNOWN, WINDOW_DAYS


def link_status_summary(links: DataFrame, leads: DataFrame) -> DataFrame:
    """Report counts and id ranges per link status and for the leads, plus consistency counts for matched links."""
    id_aggs = (
        count("*").alias("row_count"),
        count("lead_id").alias("lead_ids"),
        F.min("lead_id").alias("smallest_id"),
        F.max("lead_id").alias("largest_id"),
    )
    is_matched = col("link") == MATCHED
    by_link = links.groupBy("link").agg(
        *id_aggs,
        when(is_matched, count_if(col("email") == col("linked_lead_email"))).alias(
            "same_email"
        ),
        when(is_matched, count_if(col("vertical") != UNKNOWN)).alias("known_vertical"),
    )
    return union_tables(
        [by_link, with_literal_columns(leads.agg(*id_aggs), link="leads")]
    )


def link_cardinality(contracts: DataFrame) -> DataFrame:
    """Count lead ids, matched or not, by the number of contracts that reference them."""
    return group_size_distribution(
        contracts, "lead_id", "contracts_per_lead", "lead_ids"
    )


def close_contract_pairs(links: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Pair contracts for the same person and known product signed within the window.

    Same-day pairs appear in both orders.
    """
    detail_columns = ["conversion_id", "signed_date", "status", "premium"]
    contracts = links.filter(is_traceable("signed_date")).select(
        *PERSON_PRODUCT_KEYS, *detail_columns
    )
    pairs = find_pairs_within_days(
        contracts, PERSON_PRODUCT_KEYS, "signed_date", "conversion_id", window_days
    )
    return pairs.select(
        *PERSON_PRODUCT_KEYS,
        *detail_columns,
        *(f"next_{name}" for name in detail_columns),
    )


def orphan_email_candidates(
    orphans: DataFrame, mart: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Count the in-window leads matching each orphan contract on email alone, and those already attributed."""
    measures = {
        "leads_in_window": RangeAggregate.count(-window_days, 0),
        "already_touchpoints_of_another_contract": RangeAggregate(
            F.sum, col("is_converted").cast("int"), -window_days, 0
        ),
    }
    with_counts = with_range_aggregates(
        orphans, "signed_date", mart, "lead_date", ["email"], measures
    )
    return with_counts.select("conversion_id", "status", *measures).fillna(
        0, list(measures)
    )


def lead_candidates(
    leads: DataFrame, links: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Return each lead's candidate contract count, referencing contract count and attributed contract."""
    window_aggs = {
        "in_window": RangeAggregate.count(0, window_days),
        "first_in_window": RangeAggregate(
            F.min, struct("signed_date", "conversion_id"), 0, window_days
        ),
    }
    traceable = links.filter(is_traceable("signed_date"))
    with_window_stats = with_range_aggregates(
        leads, "lead_date", traceable, "signed_date", PERSON_PRODUCT_KEYS, window_aggs
    )

    is_in_window = (
        is_traceable("signed_date")
        & (col("email") == col("linked_lead_email"))
        & datediff("signed_date", "linked_lead_date").between(0, window_days)
    )
    link_stats = links.groupBy("lead_id").agg(
        count("*").alias("naming_contracts"),
        count_if(is_in_window).alias("both"),
        min_by("conversion_id", nulls_last_key("signed_date", "conversion_id")).alias(
            "first_naming"
        ),
    )
    return (
        with_window_stats.join(link_stats, "lead_id", "left")
        .fillna(0, ["in_window", "naming_contracts", "both"])
        .selectExpr(
            "lead_id",
            "in_window + naming_contracts - `both` AS candidates",
            "naming_contracts",
            "coalesce(first_naming, first_in_window.conversion_id) AS winner_id",
        )
    )


def contested_leads(
    leads: DataFrame, links: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Return leads with multiple candidate contracts, whose attribution depends on the tie-breaking rule."""
    return lead_candidates(leads, links, window_days).filter("candidates > 1")
