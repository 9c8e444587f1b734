"""Join contracts to the leads they reference."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from touchline.operators.cleaning import deduplicate_by_key
from touchline.operators.skew import skew_safe_join, disable_broadcast
from touchline.schemas import CONVERSION_COLUMNS
from touchline.settings import UNKNOWN

MATCHED = "matched"
ID_MISSING = "lead_id missing"
ID_NOT_FOUND = "lead_id not in leads"

# Sort order for deduplicating a contract's conflicting rows; the first row is kept.
CONTRACT_PRECEDENCE = ("signed_date", "lead_id", "email", "premium", "status")

# Keys for matching leads and contracts by person and product.
PERSON_PRODUCT_KEYS = ("email", "vertical")


def distinct_contracts(
    conversions: DataFrame, within: Sequence[str] = (), **aggregated: Column
) -> DataFrame:
    """Deduplicate contracts, keeping one whole row per non-null contract ID and ``within`` group."""
    valid_conversions = conversions.select(
        *CONVERSION_COLUMNS, *within, *aggregated
    ).filter("conversion_id IS NOT NULL")
    return deduplicate_by_key(
        valid_conversions, ["conversion_id", *within], CONTRACT_PRECEDENCE, **aggregated
    )


def link_contracts(
    contracts: DataFrame, leads: DataFrame, *lead_columns: Column | str
) -> DataFrame:
    """Left join contracts to leads, adding the match status ``link`` and the lead's ``vertical`` and ``lead_columns``.

    Orphans (contracts with no matching lead) are kept with a null vertical.
    """
    lead_lookup = leads.select(
        "lead_id", lit(MATCHED).alias("link"), "vertical", *lead_columns
    )
    orphan_reason = when(col("lead_id").isNull(), ID_MISSING).otherwise(ID_NOT_FOUND)
    # Contracts with a null lead ID never match. Salt them with their own ID to avoid skew in the join.
    salted_contracts = contracts.withColumn(
        "_spread", when(col("lead_id").isNull(), col("conversion_id")).otherwise(0)
    )
    joined = skew_safe_join(
        salted_contracts,
        lead_lookup.withColumn("_spread", col("lead_id") * 0),
        ["lead_id", "_spread"],
    )
    return joined.drop("_spread").withColumn("link", coalesce("link", orphan_reason))


def link_with_lead_details(contracts: DataFrame, leads: DataFrame) -> DataFrame:
    """Run ``link_contracts``, also adding the matched lead's ``linked_lead_email`` and ``linked_lead_date``."""
    lead_columns = col("email").alias("linked_lead_email"), col("lead_date").alias(
        "linked_lead_date"
    )
    return link_contracts(contracts, leads, *lead_columns)


def with_attributed_vertical(contracts: DataFrame, mart: DataFrame) -> DataFrame:
    """Add the same vertical as ``link_contracts``, using a materialized lead mart instead of all leads."""
    verticals = mart.filter("is_last_touch").select("conversion_id", "vertical")
    return contracts.join(disable_broadcast(verticals), "conversion_id", "left")


def orphan_contracts(linked_contracts: DataFrame) -> DataFrame:
    """Return contracts with no matching lead, which are therefore absent from the lead mart."""
    return linked_contracts.filter(col("link") != MATCHED).drop("vertical")


def is_traceable(day: str, email_column: str = "email") -> Column:
    """Check whether a lead or linked contract has the email, known vertical and date required for matching."""
    return expr(
        f"`{email_column}` IS NOT NULL AND vertical != '{UNKNOWN}' AND `{day}` IS NOT NULL"
    )
