"""Merge duplicate records deterministically."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from touchline.operators.cleaning import fill_unknown
from touchline.settings import UNKNOWN

DIMENSIONS = ("vertical", "source", "region")


def merge_by_consensus(
    records: DataFrame,
    key: str,
    columns: Sequence[str],
    *aggregates: Column,
    within: Sequence[str] = (),
) -> DataFrame:
    """Merge records into one row per non-null key and ``within`` group, including any ``aggregates``.

    Each string column in ``columns`` takes the value the duplicates agree on, ``UNKNOWN`` if they
    conflict, or null if all are null. A merged row can therefore replace its inputs in a later merge.
    Detecting conflicts by comparing min and max needs constant state, regardless of the number of duplicates.
    """
    consensus_exprs = [
        expr(
            f"if(min(`{name}`) < max(`{name}`), '{UNKNOWN}', max(`{name}`)) AS `{name}`"
        )
        for name in columns
    ]
    merged = records.groupBy(key, *within).agg(
        *aggregates, *consensus_exprs, count(key).alias("_keyed")
    )
    # A filter on the key itself would be pushed down below the cleaning steps and parse every ID twice.
    return merged.filter("_keyed > 0").drop("_keyed")


def fold_lead_copies(
    staged_leads: DataFrame, *aggregates: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate each lead's duplicates into one staged row that can be merged again with later duplicates."""
    lead_aggregates = F.max("email").alias("email"), F.min("created_at").alias(
        "created_at"
    )
    return merge_by_consensus(
        staged_leads,
        "lead_id",
        DIMENSIONS,
        *lead_aggregates,
        *aggregates,
        within=within,
    )


def finalize_leads(merged_leads: DataFrame) -> DataFrame:
    """Prepare merged leads for the marts: reorder columns, fill null dimensions and rename the date column."""
    leading_columns = ["lead_id", "email", "created_at", *DIMENSIONS]
    leads = merged_leads.select(
        *leading_columns,
        *(name for name in merged_leads.columns if name not in leading_columns),
    )
    return fill_unknown(leads, DIMENSIONS).withColumnRenamed("created_at", "lead_date")


def merge_duplicate_leads(
    staged_leads: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate leads, keeping the max email and earliest date. Conflicting or missing dimensions become unknown."""
    return finalize_leads(fold_lead_copies(staged_leads, within=within))
