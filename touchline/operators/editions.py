"""Compute multiple editions (point-in-time snapshots) of the monthly totals in a single pass.

Each row has an ``editions`` bitmask with a bit set for every edition in which it is valid. A lead, contract or
timeline is merged or attributed only once per *edition range*: consecutive editions in which it does not change.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    expr,
    lit,
    sequence,
    trunc,
    when,
)

from touchline.operators import attribution
from touchline.operators.cohorts import COHORT_KEYS, cohort_totals
from touchline.operators.consensus import fold_lead_copies, merge_duplicate_leads
from touchline.operators.linking import distinct_contracts
from touchline.operators.reshape import union_tables
from touchline.operators.skew import (
    HotKeys,
    preaggregate_hot_keys,
    skew_safe_join,
    disable_broadcast,
)
from touchline.schemas import LOADED_AT
from touchline.sources.scratch import materialize

EDITIONS_PER_PASS = 62

_EDITION_KEYS = ["editions"]


def cohort_totals_by_edition(
    cleaned_leads: DataFrame,
    cleaned_conversions: DataFrame,
    as_of_times: Sequence[Column],
    window_days: int,
) -> DataFrame:
    """Compute ``cohort_totals`` over the rows loaded by each of the ascending ``as_of_times``, indexed by ``edition``.

    Only an edition's latest ``signed_date`` is meaningful, as its cutoff; it may be null for individual cohorts.
    """
    if len(as_of_times) > EDITIONS_PER_PASS:
        raise ValueError(
            f"one pass builds at most {EDITIONS_PER_PASS} editions, not {len(as_of_times)}"
        )
    lead_rows = _assign_editions(cleaned_leads, "lead_id", as_of_times)
    lead_rows = preaggregate_hot_keys(
        lead_rows, "lead_id", partial(fold_lead_copies, within=_EDITION_KEYS)
    )
    leads = merge_duplicate_leads(
        _split_edition_ranges(lead_rows, "lead_id"), _EDITION_KEYS
    ).drop("region")
    contract_rows = _assign_editions(cleaned_conversions, "conversion_id", as_of_times)
    contract_rows = preaggregate_hot_keys(
        contract_rows,
        "conversion_id",
        partial(distinct_contracts, within=_EDITION_KEYS),
    )
    contracts = materialize(
        distinct_contracts(
            _split_edition_ranges(contract_rows, "conversion_id"), _EDITION_KEYS
        )
    )
    matched_leads, unmatched_leads = _join_by_edition(leads, contracts)

    # Each joined row corresponds to one lead mart row, regardless of which contract it is attributed to.
    cohorts = union_tables([matched_leads, unmatched_leads]).withColumn(
        "lead_month", trunc("lead_date", "month")
    )
    lead_counts = cohorts.groupBy(*COHORT_KEYS, *_EDITION_KEYS).agg(
        count("*").alias("leads")
    )
    conversion_totals = cohort_totals(
        _build_touchpoints(matched_leads, unmatched_leads, window_days), *_EDITION_KEYS
    ).withColumn("leads", lit(0))
    partial_totals = union_tables([conversion_totals, lead_counts])
    measure_columns = [
        name
        for name in partial_totals.columns
        if name not in (*COHORT_KEYS, *_EDITION_KEYS, "signed_date")
    ]
    return (
        partial_totals.withColumn(
            "edition", explode(sequence(lit(0), lit(len(as_of_times) - 1)))
        )
        .filter("getbit(editions, edition) = 1")
        .groupBy("edition", *COHORT_KEYS)
        .agg(
            *(
                coalesce(F.sum(name), lit(0))
                .cast(partial_totals.schema[name].dataType)
                .alias(name)
                for name in measure_columns
            ),
            F.max("signed_date").alias("signed_date"),
        )
    )


def _assign_editions(
    cleaned: DataFrame, key: str, as_of_times: Sequence[Column]
) -> DataFrame:
    """Keep rows with a non-null key and add a bitmask of all editions at or after their load time."""
    all_editions_mask = (1 << len(as_of_times)) - 1
    candidate_masks = (
        when(col(LOADED_AT) <= as_of, all_editions_mask >> bit << bit).cast("bigint")
        for bit, as_of in enumerate(as_of_times)
    )
    loaded_rows = cleaned.filter(col(LOADED_AT) <= as_of_times[-1]).dropna(subset=key)
    return loaded_rows.withColumn("editions", coalesce(*candidate_masks)).drop(
        LOADED_AT
    )


def _split_edition_ranges(rows: DataFrame, *keys: str) -> DataFrame:
    """Split rows at every range boundary for their key, so that a key's ``editions`` masks are equal or disjoint."""
    boundary_mask = bit_or(expr("editions ^ shiftleft(editions, 1)")).over(
        Window.partitionBy(*keys)
    )
    # ``x & (x - 1)`` clears the lowest set bit, and ``x & -x`` isolates it.
    remaining_starts_sql = (
        "aggregate(array_repeat(0, _span), _starts, (bits, step) -> bits & (bits - 1))"
    )
    return (
        rows.withColumn("_changes", boundary_mask)
        .withColumn("_starts", expr("_changes & editions"))
        .withColumn("_span", expr("explode(sequence(0, bit_count(_starts) - 1))"))
        .withColumn("_starts", expr(f"if(_span = 0, _starts, {remaining_starts_sql})"))
        .withColumn("_start", expr("_starts & -_starts"))
        .withColumn("_changes", expr("_changes & -(2 * _start)"))
        .withColumn("editions", expr("(_changes & -_changes) - _start"))
        .select(*rows.columns)
    )


def _join_by_edition(
    leads: DataFrame, contracts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return matched lead-contract pairs and unmatched leads, each restricted to the editions where it applies."""
    contract_masks = (
        contracts.dropna(subset="lead_id")
        .groupBy("lead_id")
        .agg(bit_or("editions").alias("taken"))
    )
    leads = materialize(
        leads.join(disable_broadcast(contract_masks), "lead_id", "left").fillna(
            0, ["taken"]
        )
    )
    packed_contracts = attribution.pack_contracts_for_join(
        contracts, "editions AS naming"
    )
    matched_leads = skew_safe_join(
        packed_contracts,
        disable_broadcast(leads.filter("taken != 0")),
        ["lead_id"],
        "inner",
    )

    def apply_edition_mask(rows: DataFrame, mask_sql: str) -> DataFrame:
        return (
            rows.withColumn("editions", expr(f"editions & {mask_sql}"))
            .filter("editions != 0")
            .drop("taken", "naming")
        )

    return apply_edition_mask(matched_leads, "naming"), apply_edition_mask(
        leads, "~taken"
    )


def _build_touchpoints(
    matched_leads: DataFrame, unmatched_leads: DataFrame, window_days: int
) -> DataFrame:
    """Build a subset of the lead mart that includes all first and last touches of every edition."""
    daily_keys = ["email", "vertical", "lead_date", *_EDITION_KEYS]
    unmatched_leads = preaggregate_hot_keys(
        unmatched_leads,
        "email",
        lambda hot_leads: attribution.select_min_max_rows(
            hot_leads, col("lead_id"), daily_keys
        ),
    )
    matched_leads = materialize(matched_leads)
    hot_signers = HotKeys.find("signer", matched_leads)
    events = attribution.partition_by_timeline(
        union_tables([matched_leads, unmatched_leads]), hot_signers, *_EDITION_KEYS
    )

    # Drop leads outside the attribution window of every contract in every edition, to avoid splitting them into ranges.
    descending_window = Window.partitionBy(*attribution.TIMELINE_KEYS).orderBy(
        desc("day")
    )
    next_signed_date = F.min(when(col("contract").isNotNull(), col("day"))).over(
        descending_window
    )
    is_in_window = col("contract").isNotNull() | (
        datediff(next_signed_date, "day") <= window_days
    )
    candidate_events = (
        events.withColumn("_in_reach", is_in_window)
        .filter("_in_reach")
        .drop("_in_reach")
    )
    touchpoints = attribution.attribute_timeline_events(
        _split_edition_ranges(candidate_events, *attribution.TIMELINE_KEYS),
        window_days,
        *_EDITION_KEYS,
    )
    return attribution.select_mart_columns(
        touchpoints.withColumn("region", lit(None)), *_EDITION_KEYS
    )
