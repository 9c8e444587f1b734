"""Explicit schemas for the input tables and marts. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Sequence

# Header columns of each CSV export, in file order.
LEAD_COLUMNS = ("lead_id", "email", "vertical", "source", "created_at", "region")
CONVERSION_COLUMNS = (
    "conversion_id",
    "lead_id",
    "email",
    "premium",
    "signed_date",
    "status",
)
EXPORT_COLUMNS = {"leads": LEAD_COLUMNS, "conversions": CONVERSION_COLUMNS}

LOADED_AT = "_loaded_at"


def build_string_schema(columns: Sequence[str]) -> str:
    """Build a DDL schema that declares all ``columns`` as strings."""
    return ", ".join(f"`{name}` string" for name in columns)


RAW_LEADS_SCHEMA = f"{build_string_schema(LEAD_COLUMNS)}, {LOADED_AT} timestamp_ntz"
RAW_CONVERSIONS_SCHEMA = (
    f"{build_string_schema(CONVERSION_COLUMNS)}, {LOADED_AT} timestamp_ntz"
)

TABLE_SCHEMAS = {
    "raw_leads": RAW_LEADS_SCHEMA,
    "raw_conversions": RAW_CONVERSIONS_SCHEMA,
    "conversion_exports": RAW_CONVERSIONS_SCHEMA,
    "export_records": "file_id bigint, record_no bigint, delivery_id bigint, export_name string, record_text string",
    "deliveries": "delivery_id bigint, export_date date, arrived_at timestamp_ntz",
    "quality_rules": (
        "rule_id bigint, layer string, checked_table string, rule_kind string, column_names array<string>, "
        "rule_args array<string>, min_value bigint, max_value bigint, only_if string, severity string, "
        "baseline_per_mille bigint"
    ),
}

STAGED_CONVERSIONS_SCHEMA = "conversion_id bigint, lead_id bigint, email string, premium decimal(12,2), signed_date date, status string"

MART_SCHEMAS = {
    "lead_attribution": (
        "lead_id bigint, lead_date date, lead_month date, vertical string, source string, region string, "
        "email string, is_converted boolean, conversion_id bigint, is_first_touch boolean, is_last_touch boolean, "
        "signed_date date, contract_status string, premium decimal(12,2), days_to_sign bigint"
    ),
    "monthly_cohort_kpis": (
        "vertical string, source string, lead_month date, leads bigint, conversions bigint, conversion_rate double, "
        "active_premium decimal(38,2), first_touch_conversions bigint, first_touch_conversion_rate double, "
        "first_touch_active_premium decimal(38,2), is_complete boolean"
    ),
    "customer_journeys": (
        "journey_id bigint, customer_email string, vertical string, first_touch_date date, journey_month date, "
        "last_touch_date date, touchpoints bigint, path string, first_touch_source string, last_touch_source string, "
        "is_converted boolean, conversion_id bigint, signed_date date, contract_status string, "
        "premium decimal(12,2), days_to_convert bigint, is_complete boolean"
    ),
    "customer_lifecycle": (
        "customer_email string, leads bigint, conversions bigint, total_active_premium decimal(38,2), "
        "has_active_contract boolean, acquisition_source string, first_contract_date date, "
        "returned_after_contract boolean, days_to_return bigint, return_source string, return_vertical string"
    ),
}

# Unique key of each mart. Keys are compared with null-safe equality.
MART_KEYS = {
    "lead_attribution": ("lead_id", "conversion_id"),
    "monthly_cohort_kpis": ("vertical", "source", "lead_month"),
    "customer_journeys": ("journey_id", "conversion_id"),
    "customer_lifecycle": ("customer_email",),
}
