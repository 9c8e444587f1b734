"""Build the lead mart by attributing leads to contracts.

A lead referenced by contracts is a touchpoint of each of them. Any other lead is attributed to the first
contract for the same person and product signed within the attribution window after the lead.

To avoid a range join, leads and contracts are placed on one timeline per person and product, and a single
window pass in descending date order assigns each lead its next contract. The timeline of a hot email is
salted into slices. That email's daily boundary leads and contracts (minimum and maximum id) are replicated
to the other slices and flagged as ``stands_in``, so each slice can independently determine a lead's contract
and a contract's first and last touch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    datediff,
    desc,
    desc_nulls_last,
    explode,
    expr,
    last,
    lead,
    lit,
    row_number,
    when,
)

from touchline.functions.dates import days_between, month_start
from touchline.operators.linking import is_traceable
from touchline.operators.shorthand import NO_ENCODING, DictionaryEncoder
from touchline.operators.skew import (
    HotKeys,
    explode_salts,
    repartition_for_fan_out,
    skew_safe_join,
    disable_broadcast,
    assign_salt,
)
from touchline.settings import WINDOW_DAYS

# ``timeline`` is a hash of person and salt. It comes first because integers sort faster than strings.
TIMELINE_KEYS = ("timeline", "person", "vertical")


@dataclass(frozen=True)
class AttributionHotKeys:
    """Skewed keys: emails with very many leads or contracts, and lead ids referenced by very many contracts."""

    emails: HotKeys
    named_leads: HotKeys

    @classmethod
    def find(cls, leads: DataFrame, contracts: DataFrame) -> AttributionHotKeys:
        """Detect hot keys by sampling both tables. Staged rows are sufficient and cheaper to read than merged rows."""
        emails = HotKeys.find("email", leads, contracts, can_spill=True)
        return cls(emails, HotKeys.find("lead_id", contracts, can_spill=True))


def lead_attribution(
    leads: DataFrame,
    contracts: DataFrame,
    window_days: int = WINDOW_DAYS,
    hot: AttributionHotKeys | None = None,
    shorthand: DictionaryEncoder = NO_ENCODING,
) -> DataFrame:
    """Build the lead mart, with one row per (touchpoint, contract) pair and one per unconverted lead.

    Expects merged leads and deduplicated contracts. A contract is repeated on each of its touchpoints, so
    filter on either ``is_last_touch`` or ``is_first_touch`` before counting contracts or summing premiums.
    """
    hot = hot or AttributionHotKeys.find(leads, contracts)
    return select_mart_columns(
        assign_touchpoints(leads, contracts, window_days, hot, shorthand)
    )


def select_mart_columns(touches: DataFrame, *extra_cols: str) -> DataFrame:
    """Project assigned touchpoints to the lead mart schema, followed by ``extra_cols``."""
    return touches.select(
        "lead_id",
        "lead_date",
        month_start("lead_date").alias("lead_month"),
        "vertical",
        "source",
        "region",
        "email",
        col("conversion_id").isNotNull().alias("is_converted"),
        "conversion_id",
        "is_first_touch",
        "is_last_touch",
        "signed_date",
        col("status").alias("contract_status"),
        "premium",
        days_between("lead_date", "signed_date").alias("days_to_sign"),
        *extra_cols,
    )


def assign_touchpoints(
    leads: DataFrame,
    contracts: DataFrame,
    window_days: int,
    hot: AttributionHotKeys,
    shorthand: DictionaryEncoder = NO_ENCODING,
) -> DataFrame:
    """Add contract columns (null if unattributed), first- and last-touch flags and timeline keys to every lead."""
    lead_contracts = join_leads_to_contracts(leads, contracts, hot.named_leads)
    return attribute_timeline_events(
        partition_by_timeline(lead_contracts, hot.emails, shorthand=shorthand),
        window_days,
    )


def attribute_timeline_events(
    events: DataFrame, window_days: int, *within: str
) -> DataFrame:
    """Assign each lead its contract and flag first and last touches, per ``within`` group.

    Expects ``events`` from ``partition_by_timeline``.
    """
    with_candidates = events.withColumn(
        "offer", when(col("day").isNotNull(), col("contract"))
    )
    # Within a day, contracts sort before leads. The smallest contract id sorts last, so it wins ties.
    descending_window = (
        Window.partitionBy(*TIMELINE_KEYS, *within)
        .orderBy(desc("day"), desc_nulls_last("offer.conversion_id"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_nearest = with_candidates.withColumn(
        "nearest", last("offer", ignorenulls=True).over(descending_window)
    )
    contract_in_window = when(
        datediff("nearest.signed_date", "day") <= window_days, col("nearest")
    )
    assigned = with_nearest.withColumn(
        "contract", coalesce("contract", contract_in_window)
    )
    touches = assigned.select(*events.drop("contract", "day").columns, "contract.*")
    flagged = mark_first_last_touch(
        touches, col("conversion_id").isNotNull(), *TIMELINE_KEYS, *within
    )
    return flagged.filter("NOT stands_in").drop("stands_in")


def mark_first_last_touch(
    touches: DataFrame, is_eligible: Column, *within: Column | str
) -> DataFrame:
    """Flag the earliest and latest eligible touchpoint per contract and ``within`` group.

    A touchpoint with a null date is flagged only if it is the only one in its group.
    """
    window = Window.partitionBy(*within, "conversion_id").orderBy(
        asc_nulls_last("lead_date"), "lead_id"
    )
    is_first = row_number().over(window) == 1
    is_last = lead("lead_date").over(window).isNull() & (
        is_first | col("lead_date").isNotNull()
    )
    return touches.withColumns(
        {
            "is_first_touch": is_eligible & is_first,
            "is_last_touch": is_eligible & is_last,
        }
    )


def pack_contracts_for_join(contracts: DataFrame, *extra_cols: str) -> DataFrame:
    """Pack each contract into a ``contract`` struct, alongside the ``lead_id`` join key and ``signer`` email."""
    contract_struct = "struct(conversion_id, signed_date, status, premium) AS contract"
    return contracts.selectExpr(
        "lead_id", "email AS signer", contract_struct, *extra_cols
    )


def join_leads_to_contracts(
    leads: DataFrame, contracts: DataFrame, hot_leads: HotKeys
) -> DataFrame:
    """Left-join leads to the output of ``pack_contracts_for_join`` on ``lead_id``.

    A plain join reuses the partitioning of the merged leads, but Spark cannot split a hot key on the
    nullable side of an outer join. With hot keys, the result is the union of an inner join and an anti join.
    """
    packed_contracts = disable_broadcast(pack_contracts_for_join(contracts))
    if not hot_leads:
        return leads.join(packed_contracts, "lead_id", "left")
    unmatched_leads = leads.join(
        packed_contracts.select("lead_id").distinct(), "lead_id", "anti"
    )
    return skew_safe_join(packed_contracts, leads, ["lead_id"], "inner").unionByName(
        unmatched_leads, allowMissingColumns=True
    )


def partition_by_timeline(
    lead_contracts: DataFrame,
    hot_emails: HotKeys,
    *within: str,
    shorthand: DictionaryEncoder = NO_ENCODING,
) -> DataFrame:
    """Repartition joined rows by ``timeline``. A lead referenced by a contract uses its signer and signing ``day``.

    Rows that cannot be linked to others have a null day and are hash-distributed by their ids. To reduce shuffle
    size, an email is sent only once per row and derived columns are recomputed after the shuffle.
    """
    id_cols = ("lead_id", "contract.conversion_id")
    with_day = _with_event_day(
        lead_contracts.withColumn("person", expr("if(contract IS NULL, email, signer)"))
    )
    events = hot_emails.with_slices(with_day, "person").withColumns(
        {
            "timeline": when(col("day").isNull(), F.hash(*id_cols)).otherwise(
                _timeline_key(assign_salt(*id_cols))
            ),
            "other": expr("if(email <=> person, NULL, struct(email))"),
            "stands_in": lit(False),
        }
    )
    if hot_emails:
        events = events.unionByName(_replicate_boundary_rows(events, within))
    shuffle_input = events.select(
        "timeline",
        *lead_contracts.drop("email", "signer").columns,
        "other",
        "stands_in",
        "person",
    )
    repartitioned = shorthand.repartition(shuffle_input, "timeline", "lead_date")
    return _with_event_day(
        repartitioned.withColumn(
            "email", expr("if(other IS NULL, person, other.email)")
        ).drop("other")
    )


def select_min_max_rows(
    df: DataFrame, sort_key: Column, group_cols: Sequence[Column | str]
) -> DataFrame:
    """Select the rows with the minimum and maximum integer ``sort_key`` in each group.

    Each task shuffles only its local minimum and maximum rows.
    """
    exploded = df.withColumn("_number", sort_key).withColumn(
        "_upwards", explode(lit([True, False]))
    )
    rank_window = Window.partitionBy(*group_cols, "_upwards").orderBy(
        expr("if(_upwards, _number, ~_number)")
    )
    min_max_rows = exploded.withColumn("_place", row_number().over(rank_window)).filter(
        "_place = 1"
    )
    # Deduplicate single-row groups, where the same row is both the minimum and the maximum.
    dedup_window = Window.partitionBy(*group_cols, "_number").orderBy("_upwards")
    return (
        min_max_rows.withColumn("_place", row_number().over(dedup_window))
        .filter("_place = 1")
        .select(*df.columns)
    )


def _with_event_day(events: DataFrame) -> DataFrame:
    with_day = events.withColumn(
        "day", expr("if(contract IS NULL, lead_date, contract.signed_date)")
    )
    return with_day.withColumn("day", when(is_traceable("day", "person"), col("day")))


def _replicate_boundary_rows(events: DataFrame, within: Sequence[str]) -> DataFrame:
    """Replicate to a hot email's other slices the rows that can determine attribution or a first or last touch."""
    hot_events = events.filter("slices > 1 AND day IS NOT NULL")
    group_cols = ["person", "vertical", "day", col("contract").isNull(), *within]
    boundary_rows = select_min_max_rows(
        hot_events, coalesce("contract.conversion_id", "lead_id"), group_cols
    )
    replicated = repartition_for_fan_out(boundary_rows, "lead_id").withColumn(
        "slice", explode_salts()
    )
    target_timeline = _timeline_key(col("slice"))
    cross_slice_rows = replicated.filter(target_timeline != col("timeline"))
    return cross_slice_rows.withColumns(
        {"timeline": target_timeline, "stands_in": lit(True)}
    ).drop("slice")


def _timeline_key(salt: Column) -> Column:
    return F.hash("person", salt)
