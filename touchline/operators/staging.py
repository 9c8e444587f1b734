"""The staging layer: typed and cleaned rows, without joins or business rules."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.operators import cleaning
from touchline.schemas import LOADED_AT
from touchline.settings import DEFAULTS, Settings


def clean_leads(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Clean and cast the six lead columns. Other columns pass through."""
    return (
        raw_df.transform(
            cleaning.trim_blank_to_null,
            ["lead_id", "vertical", "source", "created_at", "region"],
        )
        .transform(cleaning.normalize_email)
        .transform(cleaning.cast_ids, ["lead_id"])
        .transform(cleaning.parse_dates_by_shape, "created_at", settings.date_formats)
    )


def clean_conversions(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Clean and cast the six contract columns. Other columns pass through."""
    return (
        raw_df.transform(
            cleaning.trim_blank_to_null,
            ["conversion_id", "lead_id", "premium", "signed_date"],
        )
        .transform(cleaning.normalize_email)
        .transform(cleaning.canonicalize_values, "status", settings.status_synonyms)
        .transform(cleaning.cast_ids, ["conversion_id", "lead_id"])
        .transform(cleaning.parse_amounts, "premium")
        .transform(cleaning.parse_dates_by_shape, "signed_date", settings.date_formats)
    )


def stage_leads(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one cleaned row per exported lead row. Duplicates are kept so that quality checks can count them."""
    return clean_leads(raw_df, settings).drop(LOADED_AT)


def stage_conversions(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Clean and deduplicate contract rows. Rows that are identical after cleaning count as duplicates."""
    return cleaning.drop_exact_duplicates(
        clean_conversions(raw_df, settings), ignoring=[LOADED_AT]
    )
