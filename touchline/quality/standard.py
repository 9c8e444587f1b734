"""Standard data quality rules, for teams that do not maintain their own ``quality_rules`` table.

Each check runs in the earliest layer where its issue can be detected. Baselines allow for known issues in the
source data and are expressed in failures per 1,000 rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Any

from touchline.quality.rules import TABLES_BY_LAYER, Rule
from touchline.settings import (
    CHANNELS,
    DEFAULTS,
    REGIONS,
    STATUSES,
    UNKNOWN,
    VERTICALS,
    Settings,
)

RuleSpec = dict[str, Any]


def standard_rules(settings: Settings = DEFAULTS) -> list[Rule]:
    """Return all standard rules, numbered from 1. Date formats and day ranges come from ``settings``."""
    specs_by_table = {**_source_rules(settings), **_mart_rules(settings)}
    ordered_specs = (
        (layer, table, spec)
        for layer, tables in TABLES_BY_LAYER.items()
        for table in tables
        for spec in specs_by_table[table]
    )
    return [
        Rule(rule_id, layer, table, **spec)
        for rule_id, (layer, table, spec) in enumerate(ordered_specs, start=1)
    ]


def _source_rules(settings: Settings) -> dict[str, list[RuleSpec]]:
    return {
        "raw_leads": [
            *_column_rules("not_null", "lead_id"),
            *_column_rules("shape", "created_at", args=settings.date_formats),
        ],
        "raw_conversions": [
            *_column_rules("not_null", "conversion_id"),
            *_column_rules("decimal", "premium"),
            *_column_rules("shape", "signed_date", args=settings.date_formats),
        ],
        "stage_leads": [
            *_column_rules("not_null", "lead_id", "email", "source", "created_at"),
            *_column_rules("not_null", "vertical", baseline_per_mille=25),
            *_column_rules("not_null", "region", baseline_per_mille=41),
            *_column_rules("unique", "lead_id", baseline_per_mille=33),
            *_column_rules("accepted_values", "vertical", args=VERTICALS),
            *_column_rules("accepted_values", "source", args=CHANNELS),
            *_column_rules("accepted_values", "region", args=REGIONS, severity="warn"),
        ],
        "stage_conversions": [
            *_column_rules(
                "not_null", "conversion_id", "email", "signed_date", "status"
            ),
            *_column_rules("not_null", "lead_id", baseline_per_mille=60),
            *_column_rules("not_null", "premium", baseline_per_mille=40),
            *_column_rules("unique", "conversion_id"),
            *_column_rules(
                "relationship",
                "lead_id",
                args=("stage_leads", "lead_id"),
                baseline_per_mille=120,
            ),
            *_column_rules("range", "premium", min_value=0, baseline_per_mille=40),
            *_column_rules("accepted_values", "status", args=STATUSES),
            _assertion_rule("check_contract_email"),
        ],
    }


def _mart_rules(settings: Settings) -> dict[str, list[RuleSpec]]:
    contract_columns = ("conversion_id", "signed_date", "contract_status")
    cohort_keys = ("vertical", "source", "lead_month")
    conversion_columns = ("conversions", "first_touch_conversions")
    rate_columns = ("conversion_rate", "first_touch_conversion_rate")
    premium_columns = ("active_premium", "first_touch_active_premium")
    return {
        "lead_attribution": [
            *_column_rules(
                "not_null", "lead_id", "lead_date", *cohort_keys, "region", "email"
            ),
            *_column_rules(
                "not_null", "is_converted", "is_first_touch", "is_last_touch"
            ),
            *_column_rules(
                "not_null", *contract_columns, "days_to_sign", only_if="is_converted"
            ),
            *_column_rules("unique", "lead_id"),
            *_column_rules("unique", "conversion_id", only_if="is_first_touch"),
            *_column_rules("unique", "conversion_id", only_if="is_last_touch"),
            *_column_rules("accepted_values", "vertical", args=(*VERTICALS, UNKNOWN)),
            *_column_rules("accepted_values", "source", args=(*CHANNELS, UNKNOWN)),
            *_column_rules("accepted_values", "contract_status", args=STATUSES),
            *_column_rules(
                "range", "days_to_sign", min_value=0, max_value=settings.window_days
            ),
            _assertion_rule("check_linked_is_last_touch", baseline_per_mille=9),
            _assertion_rule("check_repeat_contracts", severity="warn"),
            _assertion_rule("reconcile_totals"),
        ],
        "monthly_cohort_kpis": [
            *_column_rules(
                "not_null",
                *cohort_keys,
                "leads",
                *conversion_columns,
                *rate_columns,
                *premium_columns,
                "is_complete",
            ),
            {"rule_kind": "unique", "column_names": cohort_keys},
            {"rule_kind": "at_most", "column_names": (*conversion_columns, "leads")},
            *_column_rules("range", "leads", min_value=1),
            *_column_rules("range", *rate_columns, min_value=0, max_value=1),
            *_column_rules("range", *premium_columns, min_value=0),
        ],
        "customer_journeys": [
            *_column_rules(
                "not_null",
                "journey_id",
                "customer_email",
                "vertical",
                "is_converted",
                "is_complete",
            ),
            *_column_rules(
                "not_null", "first_touch_date", "journey_month", "last_touch_date"
            ),
            *_column_rules(
                "not_null",
                "touchpoints",
                "path",
                "first_touch_source",
                "last_touch_source",
            ),
            *_column_rules(
                "not_null", *contract_columns, "days_to_convert", only_if="is_converted"
            ),
            *_column_rules("unique", "journey_id", "conversion_id"),
            {
                "rule_kind": "at_most",
                "column_names": ("first_touch_date", "last_touch_date"),
            },
            *_column_rules("accepted_values", "vertical", args=(*VERTICALS, UNKNOWN)),
            *_column_rules("accepted_values", "contract_status", args=STATUSES),
            *_column_rules("range", "touchpoints", min_value=1),
            *_column_rules(
                "range", "days_to_convert", min_value=0, max_value=settings.window_days
            ),
        ],
        "customer_lifecycle": [
            *_column_rules("not_null", "customer_email", "leads", "conversions"),
            *_column_rules(
                "not_null", "has_active_contract", "returned_after_contract"
            ),
            *_column_rules("unique", "customer_email"),
            *_column_rules(
                "accepted_values", "acquisition_source", args=(*CHANNELS, UNKNOWN)
            ),
            *_column_rules(
                "accepted_values", "return_vertical", args=("same", "new", UNKNOWN)
            ),
            *_column_rules("range", "days_to_return", min_value=1),
            _assertion_rule("check_one_domain_per_name", severity="warn"),
        ],
    }


def _column_rules(
    kind: str, *columns: str, args: Iterable[str] = (), **options: Any
) -> Iterator[RuleSpec]:
    return (
        {
            "rule_kind": kind,
            "column_names": (column,),
            "rule_args": tuple(args),
            **options,
        }
        for column in columns
    )


def _assertion_rule(name: str, **options: Any) -> RuleSpec:
    return {"rule_kind": "assertion", "rule_args": (name,), **options}
