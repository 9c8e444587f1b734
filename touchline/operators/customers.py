"""Customer mart: lead, contract and return metrics per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    min_by,
    struct,
    when,
)

from touchline.functions.dates import days_between
from touchline.functions.numbers import AMOUNT_TOTAL_TYPE
from touchline.functions.ordering import nulls_last_key
from touchline.operators.reshape import union_tables
from touchline.operators.shorthand import NO_ENCODING, DictionaryEncoder
from touchline.operators.skew import preaggregate_hot_keys
from touchline.settings import UNKNOWN


def customer_addresses(leads: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return the customer mart's ``customer_email`` column without running attribution."""
    return (
        leads.select("email")
        .union(contracts.select("email"))
        .dropna()
        .distinct()
        .toDF("customer_email")
    )


def contracts_per_customer(
    contracts: DataFrame, strict_nulls: bool = False
) -> DataFrame:
    """Aggregate contracts by email: total and active counts, active premium, and first contract date and vertical.

    The premium is null if no active contract has one or, with ``strict_nulls``, if any active contract lacks one.
    """
    is_active = col("status") == "active"
    active_premiums = when(is_active, col("premium"))
    total_premium = F.sum(active_premiums)
    if strict_nulls:
        total_premium = when(
            count(active_premiums) == count_if(is_active), total_premium
        )
    return (
        contracts.filter("email IS NOT NULL")
        .groupBy("email")
        .agg(
            count("*").alias("conversions"),
            count_if(is_active).alias("active_contracts"),
            total_premium.cast(AMOUNT_TOTAL_TYPE).alias("active_premium"),
            F.min("signed_date").alias("first_contract_date"),
            min_by("vertical", nulls_last_key("signed_date", "conversion_id")).alias(
                "first_contract_vertical"
            ),
        )
    )


def leads_per_customer(
    mart: DataFrame,
    contract_stats: DataFrame,
    keep_signers: bool = False,
    shorthand: DictionaryEncoder = NO_ENCODING,
) -> DataFrame:
    """Aggregate leads by email: lead count, acquisition source and return lead details.

    The *return lead* is the first lead strictly after the first contract date, in any vertical and with no time limit.
    ``contract_stats`` is the output of ``contracts_per_customer``. ``keep_signers`` includes its columns and
    retains customers who have a contract but no leads.
    """
    leads = mart.dropna(subset="email").selectExpr(
        "lead_id", "lead_date", "1L AS leads", "source", "vertical", "email"
    )
    contract_rows = (
        contract_stats
        if keep_signers
        else contract_stats.select("email", "first_contract_date")
    )
    shuffle_input = union_tables(
        [preaggregate_hot_keys(leads, "email", _first_lead_per_day), contract_rows]
    )
    # Put the variable-length email last so it does not shift the other values' offsets, which improves compression.
    events = shorthand.repartition(
        shuffle_input.select(*shuffle_input.drop("email").columns, "email"),
        "email",
        "lead_date",
    )
    first_lead_sql = "min(struct(lead_date IS NULL, lead_date, lead_id, source)) FILTER (WHERE leads > 0)"
    return_lead_sql = "min(struct(lead_date, lead_id, source, vertical)) FILTER (WHERE lead_date > first_signing)"
    contract_columns = contract_stats.drop("email").columns if keep_signers else []
    customers = (
        events.withColumn(
            "first_signing",
            F.min("first_contract_date").over(Window.partitionBy("email")),
        )
        .groupBy("email")
        .agg(
            F.sum("leads").alias("leads"),
            expr(first_lead_sql).alias("earliest"),
            expr(return_lead_sql).alias("back"),
            *(F.max(name).alias(name) for name in contract_columns),
        )
        .selectExpr(
            "email",
            "leads",
            "earliest.source AS acquisition_source",
            "back.lead_date AS return_date",
            "back.source AS return_source",
            "back.vertical AS return_lead_vertical",
            *contract_columns,
        )
    )
    return customers if keep_signers else customers.filter("leads > 0")


def customer_lifecycle(
    mart: DataFrame,
    contracts: DataFrame,
    strict_nulls: bool = False,
    shorthand: DictionaryEncoder = NO_ENCODING,
) -> DataFrame:
    """Build the customer mart, with one row per email that has a lead or a contract.

    ``contracts`` must contain all deduplicated contracts with their vertical, including orphans.
    """
    contract_stats = contracts_per_customer(contracts, strict_nulls)
    customers = leads_per_customer(
        mart, contract_stats, keep_signers=True, shorthand=shorthand
    )
    is_active = col("active_contracts") > 0
    has_returned = col("return_date").isNotNull()
    first_vertical = coalesce("first_contract_vertical", lit(UNKNOWN))
    return_vertical = col("return_lead_vertical")
    vertical_comparison = (
        when((first_vertical == UNKNOWN) | (return_vertical == UNKNOWN), UNKNOWN)
        .when(first_vertical == return_vertical, "same")
        .otherwise("new")
    )
    return customers.fillna(0, ["leads", "conversions", "active_contracts"]).select(
        col("email").alias("customer_email"),
        "leads",
        "conversions",
        when(is_active, col("active_premium"))
        .otherwise(0)
        .alias("total_active_premium"),
        is_active.alias("has_active_contract"),
        "acquisition_source",
        "first_contract_date",
        has_returned.alias("returned_after_contract"),
        days_between("first_contract_date", "return_date").alias("days_to_return"),
        "return_source",
        when(has_returned, vertical_comparison).alias("return_vertical"),
    )


def _first_lead_per_day(leads: DataFrame) -> DataFrame:
    """Count leads per email and day, keeping the first. Only that one can be the acquisition or return lead."""
    first_lead = F.min(struct("lead_id", "source", "vertical")).alias("first")
    daily_leads = leads.groupBy("email", "lead_date").agg(
        F.sum("leads").alias("leads"), first_lead
    )
    return daily_leads.select("email", "lead_date", "leads", "first.*")
