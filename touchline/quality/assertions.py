"""Cross-table and cross-row checks. Each returns its violations, except ``reconcile_totals``."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if

from touchline.functions.dates import days_between
from touchline.functions.numbers import AMOUNT_TOTAL_TYPE, total
from touchline.functions.text import email_local_part
from touchline.operators.cohorts import active_premium
from touchline.operators.linking import PERSON_PRODUCT_KEYS, distinct_contracts
from touchline.operators.reshape import (
    with_literal_columns,
    combine_aggregates,
    union_tables,
)
from touchline.operators.skew import (
    skew_safe_semi_join,
    skew_safe_join,
    disable_broadcast,
    repeat_rows,
)
from touchline.operators.timeline import count_pairs_within_days, find_pairs_within_days
from touchline.quality.checks import check_parses_as_decimal, check_shape
from touchline.settings import DATE_FORMATS, WINDOW_DAYS
from touchline.sources.tables import Tables

Assertion = Callable[[Tables], DataFrame]

# Maps each aggregate mart total to the lead mart or staging total it must equal.
_RECONCILIATIONS = {
    "journey_touchpoints": "mart_rows",
    "monthly_leads": "mart_rows",
    "customer_leads": "mart_rows",
    "converted_journeys": "mart_contracts",
    "monthly_conversions": "mart_contracts",
    "monthly_first_touch_conversions": "mart_contracts",
    "monthly_active_premium": "mart_premium",
    "monthly_first_touch_active_premium": "mart_premium",
    "customer_conversions": "staged_contracts",
}


def raw_format_violations(
    raw_leads: DataFrame,
    raw_conversions: DataFrame,
    date_shapes: Sequence[str] = tuple(DATE_FORMATS),
) -> DataFrame:
    """Return the raw values of dates with an unknown shape and of non-numeric premiums."""
    check_results = [
        (
            "raw_leads",
            "lead_id",
            "created_at",
            check_shape(raw_leads, "created_at", date_shapes),
        ),
        (
            "raw_conversions",
            "conversion_id",
            "signed_date",
            check_shape(raw_conversions, "signed_date", date_shapes),
        ),
        (
            "raw_conversions",
            "conversion_id",
            "premium",
            check_parses_as_decimal(raw_conversions, "premium"),
        ),
    ]
    return union_tables(
        with_literal_columns(
            violations.selectExpr(
                f"{key} AS record_id", f"{column} AS raw_value", "shape"
            ),
            dataset=name,
            column_name=column,
        )
        for name, key, column, violations in check_results
    )


def check_contract_email(
    staged_conversions: DataFrame, staged_leads: DataFrame
) -> DataFrame:
    """Return contracts whose email differs from the linked lead's, once per mismatching lead row."""
    return repeat_rows(_email_mismatches(staged_conversions, staged_leads), "copies")


def check_linked_is_last_touch(mart: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return contracts whose last touch is not their linked lead."""
    linked_leads = contracts.selectExpr("conversion_id", "lead_id AS linked_lead_id")
    last_touches = mart.filter("is_last_touch").selectExpr(
        "conversion_id", "lead_id AS last_touch_lead_id"
    )
    return linked_leads.join(disable_broadcast(last_touches), "conversion_id").filter(
        "linked_lead_id != last_touch_lead_id"
    )


def check_one_domain_per_name(customers: DataFrame) -> DataFrame:
    """Return email local parts shared by multiple customers, who may be duplicates of one person."""
    by_local_part = customers.groupBy(
        email_local_part("customer_email").alias("local_name")
    )
    return by_local_part.agg(count("*").alias("email_addresses")).filter(
        "email_addresses > 1"
    )


def check_repeat_contracts(
    mart: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Return contract pairs for the same customer and vertical signed within the window, earlier contract first."""
    pairs = find_pairs_within_days(
        _select_signings(mart),
        PERSON_PRODUCT_KEYS,
        "signed_date",
        "conversion_id",
        window_days,
    )
    days_apart = days_between("signed_date", "next_signed_date").alias("days_apart")
    unique_pairs = pairs.filter(
        "signed_date < next_signed_date OR conversion_id < next_conversion_id"
    )
    return unique_pairs.select(
        *PERSON_PRODUCT_KEYS, "conversion_id", "next_conversion_id", days_apart
    )


def reconcile_totals(tables: Tables) -> DataFrame:
    """Compare nine aggregate mart totals with their expected values from the lead mart or staging."""
    additive_measures = (
        "leads",
        "conversions",
        "first_touch_conversions",
        "active_premium",
        "first_touch_active_premium",
    )
    totals = combine_aggregates(
        tables["stage_conversions"].agg(count("*").alias("staged_contracts")),
        tables["lead_attribution"].agg(
            count("*").alias("mart_rows"),
            count_distinct("conversion_id").alias("mart_contracts"),
            active_premium().alias("mart_premium"),
        ),
        tables["monthly_cohort_kpis"].agg(
            *(total(name).alias(f"monthly_{name}") for name in additive_measures)
        ),
        tables["customer_journeys"].agg(
            total("touchpoints").alias("journey_touchpoints"),
            count_if("is_converted").alias("converted_journeys"),
        ),
        tables["customer_lifecycle"].agg(
            total("leads").alias("customer_leads"),
            total("conversions").alias("customer_conversions"),
        ),
    )
    stack_args = ", ".join(
        f"'{actual}', cast({expected} AS {AMOUNT_TOTAL_TYPE}), cast({actual} AS {AMOUNT_TOTAL_TYPE})"
        for actual, expected in _RECONCILIATIONS.items()
    )
    comparisons = totals.selectExpr(
        f"stack({len(_RECONCILIATIONS)}, {stack_args}) AS (measure, expected, actual)"
    )
    return comparisons.withColumn("is_equal", col("expected") == col("actual"))


def failure_counters(
    window_days: int, custom_assertions: Mapping[str, Assertion]
) -> dict[str, Assertion]:
    """Map each assertion a rule can reference to a function returning one column that sums to its failure count.

    Most violations are counted row by row. Pairwise violations are counted without materializing the pairs.
    """

    def find_last_touch_mismatches(tables: Tables) -> DataFrame:
        return check_linked_is_last_touch(
            tables["lead_attribution"], distinct_contracts(tables["stage_conversions"])
        )

    def count_email_mismatches(tables: Tables) -> DataFrame:
        return _email_mismatches(
            tables["stage_conversions"], tables["stage_leads"]
        ).select("copies")

    def count_repeat_pairs(tables: Tables) -> DataFrame:
        signings = _select_signings(tables["lead_attribution"])
        return count_pairs_within_days(
            signings, PERSON_PRODUCT_KEYS, "signed_date", window_days
        ).select("pairs")

    row_assertions: dict[str, Assertion] = {
        "check_linked_is_last_touch": find_last_touch_mismatches,
        "check_one_domain_per_name": lambda tables: check_one_domain_per_name(
            tables["customer_lifecycle"]
        ),
        "raw_format_violations": lambda tables: raw_format_violations(
            tables["raw_leads"], tables["raw_conversions"]
        ),
        **custom_assertions,
    }
    return {
        "check_contract_email": count_email_mismatches,
        "check_repeat_contracts": count_repeat_pairs,
        "reconcile_totals": lambda tables: reconcile_totals(tables).selectExpr(
            "bigint(NOT bool_and(is_equal))"
        ),
        **{
            name: _make_row_counter(assertion)
            for name, assertion in row_assertions.items()
        },
    }


def _make_row_counter(assertion: Assertion) -> Assertion:
    return lambda tables: assertion(tables).selectExpr("1L")


def _select_signings(mart: DataFrame) -> DataFrame:
    return mart.filter("is_last_touch").select(
        *PERSON_PRODUCT_KEYS, "conversion_id", "signed_date"
    )


def _email_mismatches(
    staged_conversions: DataFrame, staged_leads: DataFrame
) -> DataFrame:
    """Find contract/lead email mismatches, pre-aggregating duplicate leads so each is compared only once."""
    linked_leads = skew_safe_semi_join(
        staged_leads,
        disable_broadcast(staged_conversions.dropna(subset="lead_id")),
        ["lead_id"],
    )
    by_lead_email = linked_leads.groupBy("lead_id", col("email").alias("lead_email"))
    email_counts = by_lead_email.agg(count("lead_id").alias("copies")).filter(
        "copies > 0"
    )
    contracts = staged_conversions.select("conversion_id", "email", "lead_id")
    return skew_safe_join(
        contracts, disable_broadcast(email_counts), ["lead_id"], "inner"
    ).filter("email != lead_email")
