from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tests.support import make_contract, build_layers, make_lead, rows
from touchline.operators.cohorts import monthly_cohort_kpis
from touchline.settings import Settings

pytestmark = pytest.mark.usefixtures("any_size")

TOUCH_ROLES = {
    (True, True): "only",
    (True, False): "first",
    (False, True): "last",
    (False, False): "-",
}


def collect_touchpoints(spark, leads, contracts, settings=Settings()):
    mart_df = build_layers(spark, leads, contracts, settings).mart
    touchpoints = rows(
        mart_df, "lead_id", "conversion_id", "is_first_touch", "is_last_touch"
    )
    return [
        (lead_id, conversion_id, TOUCH_ROLES[is_first, is_last])
        for lead_id, conversion_id, is_first, is_last in touchpoints
    ]


def test_attribution_window_bounds_are_inclusive(spark):
    days = ["2024-01-19", "2024-01-20", "2024-02-10", "2024-02-29", "2024-03-01"]
    leads = [make_lead(lead_id, day=day) for lead_id, day in enumerate(days, start=1)]
    contracts = [make_contract(9, 3, day="2024-02-29")]
    assert collect_touchpoints(spark, leads, contracts) == [
        (1, None, "-"),
        (2, 9, "first"),
        (3, 9, "-"),
        (4, 9, "last"),
        (5, None, "-"),
    ]
    assert collect_touchpoints(spark, leads, contracts, Settings(window_days=0))[
        1:4
    ] == [
        (2, None, "-"),
        (3, 9, "first"),
        (4, 9, "last"),
    ]


def test_lead_is_attributed_to_referencing_contract_or_else_earliest_contract(spark):
    leads = [
        make_lead(1, day="2024-05-01"),
        make_lead(2, day="2024-05-02"),
        make_lead(3, day="2024-05-03"),
        make_lead(4, day="2024-05-04"),
    ]
    contracts = [
        make_contract(30, 1, day="2024-05-10"),
        make_contract(20, 2, day="2024-05-10"),
        make_contract(10, 3, day="2024-05-11"),
    ]
    assert collect_touchpoints(spark, leads, contracts) == [
        (1, 30, "only"),
        (2, 20, "first"),
        (3, 10, "only"),
        (4, 20, "last"),
    ]


def test_leads_match_on_contract_email_and_referenced_lead_vertical(spark):
    leads = [
        make_lead(1, "old@x.example", "2023-01-01"),
        make_lead(2),
        make_lead(3, vertical="leben"),
        make_lead(4, "old@x.example"),
    ]
    assert collect_touchpoints(spark, leads, [make_contract(9, 1)]) == [
        (1, 9, "first"),
        (2, 9, "last"),
        (3, None, "-"),
        (4, None, "-"),
    ]


def test_unknown_and_null_join_keys_do_not_match(spark):
    leads = [
        make_lead(1, vertical=None),
        make_lead(2, vertical=None),
        make_lead(3, None),
        make_lead(4, None),
        make_lead(5),
        make_lead(6),
        make_lead(7, day=None),
    ]
    contracts = [
        make_contract(10, 1),
        make_contract(11, 3, None),
        make_contract(12, 5, day=None),
        make_contract(13, 99),
        make_contract(14, None),
    ]
    converted = [
        touchpoint
        for touchpoint in collect_touchpoints(spark, leads, contracts)
        if touchpoint[1]
    ]
    assert converted == [(1, 10, "only"), (3, 11, "only"), (5, 12, "only")]


def test_lead_referenced_by_multiple_contracts_has_one_row_per_contract(spark):
    contracts = [make_contract(conversion_id, 1) for conversion_id in (10, 11, 12, 13)]
    expected = [
        (1, 10, "first"),
        (1, 11, "only"),
        (1, 12, "only"),
        (1, 13, "only"),
        (2, 10, "last"),
    ]
    assert (
        collect_touchpoints(spark, [make_lead(1), make_lead(2)], contracts) == expected
    )


def test_undated_touchpoint_is_first_or_last_only_in_single_touch_journey(spark):
    leads = [make_lead(1, day=None), make_lead(2), make_lead(3, "b@x.example", None)]
    contracts = [make_contract(10, 1), make_contract(11, 3, "b@x.example")]
    assert collect_touchpoints(spark, leads, contracts) == [
        (1, 10, "-"),
        (2, 10, "only"),
        (3, 11, "only"),
    ]


def test_contract_counts_in_touchpoint_month_and_cutoff_ignores_orphans(spark):
    leads = [make_lead(1, day="2024-01-31"), make_lead(2, day="2024-02-01")]
    mart_df = build_layers(
        spark,
        leads,
        [
            make_contract(9, 2, day="2024-03-11"),
            make_contract(8, None, day="2025-01-01"),
        ],
    ).mart
    columns = (
        "lead_month",
        "conversions",
        "first_touch_conversions",
        "active_premium",
        "is_complete",
    )
    assert rows(monthly_cohort_kpis(mart_df), *columns) == [
        (date(2024, 1, 1), 0, 1, Decimal(0), True),
        (date(2024, 2, 1), 1, 0, Decimal(100), False),
    ]
    assert rows(
        monthly_cohort_kpis(mart_df, cutoff=lit(date(2024, 3, 10))), "is_complete"
    ) == [(False,), (False,)]


def test_is_complete_is_null_without_contracts(spark):
    layers = build_layers(spark, [make_lead(1)])
    assert (
        rows(layers.monthly, "is_complete")
        == rows(layers.journeys, "is_complete")
        == [(None,)]
    )
