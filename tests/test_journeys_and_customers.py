from __future__ import annotations

from decimal import Decimal

import pytest

from tests.support import make_contract, build_layers, make_lead, rows
from touchline.operators.customers import customer_lifecycle
from touchline.operators.journeys import days_since_previous_touch, journey_touchpoints

pytestmark = pytest.mark.usefixtures("any_size")


def test_gap_equal_to_window_does_not_split_journey(spark):
    leads = [
        make_lead(5, day="2024-01-01", source="direct"),
        make_lead(2, day="2024-02-10", source="newsletter"),
        make_lead(1, day="2024-02-10"),
        make_lead(3, day="2024-03-22"),
    ]
    layers = build_layers(spark, leads)
    assert rows(layers.journeys, "journey_id", "path") == [
        (3, "google"),
        (5, "direct > google > newsletter"),
    ]
    touchpoints = rows(
        journey_touchpoints(layers.stored_mart),
        "lead_id",
        "journey_id",
        "touch_no",
        "days_since_previous",
    )
    assert touchpoints == [
        (1, 5, 2, 40),
        (2, 5, 3, 0),
        (3, 3, 1, None),
        (5, 5, 1, None),
    ]
    assert rows(days_since_previous_touch(layers.stored_mart), "lead_id", "pause") == [
        (1, 40),
        (2, 0),
        (3, 41),
        (5, None),
    ]


def test_converted_lead_does_not_merge_adjacent_unconverted_journeys(spark):
    leads = [
        make_lead(1, day="2024-01-01"),
        make_lead(2, day="2024-02-01"),
        make_lead(3, day="2024-03-01"),
    ]
    journeys = build_layers(
        spark, leads, [make_contract(9, 2, day="2024-02-20")]
    ).journeys
    expected = [(1, None, None, True), (2, 9, 19, True), (3, None, None, False)]
    assert (
        rows(journeys, "journey_id", "conversion_id", "days_to_convert", "is_complete")
        == expected
    )


def test_leads_of_one_contract_form_one_journey_regardless_of_gaps(spark):
    leads = [
        make_lead(1, "old@x.example", "2023-01-01", source="direct"),
        make_lead(2),
        make_lead(3),
    ]
    journeys = build_layers(spark, leads, [make_contract(9, 1)]).journeys
    assert rows(journeys, "customer_email", "path") == [
        ("old@x.example", "direct > google > google")
    ]


def test_leads_without_email_or_date_form_separate_journeys(spark):
    leads = [
        make_lead(1, None),
        make_lead(2, None),
        make_lead(3, day=None),
        make_lead(4, day=None),
        make_lead(5, vertical=None),
        make_lead(6, vertical=""),
    ]
    assert rows(build_layers(spark, leads).journeys, "journey_id", "touchpoints") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
        (5, 2),
    ]


def test_long_journey_path_is_not_truncated(spark):
    sources = [("google", "direct", "newsletter")[i * i % 7 % 3] for i in range(600)]
    leads = [make_lead(i * 10**15, source=source) for i, source in enumerate(sources)]
    assert rows(build_layers(spark, leads).journeys, "path") == [(" > ".join(sources),)]


def test_premium_is_zero_without_active_contract_and_null_if_unknown(spark):
    contracts = [
        make_contract(1, None, "none@x.example", status="cancelled"),
        make_contract(2, None, "some@x.example", premium="70"),
        make_contract(3, None, "some@x.example", premium=None),
        make_contract(4, None, "unknown@x.example", premium=None),
    ]
    layers = build_layers(spark, [make_lead(1, "lead@x.example")], contracts)
    assert rows(
        layers.customers,
        "customer_email",
        "leads",
        "conversions",
        "total_active_premium",
    ) == [
        ("lead@x.example", 1, 0, Decimal(0)),
        ("none@x.example", 0, 1, Decimal(0)),
        ("some@x.example", 0, 2, Decimal(70)),
        ("unknown@x.example", 0, 1, None),
    ]
    strict_df = customer_lifecycle(
        layers.mart, layers.linked_contracts, strict_nulls=True
    )
    assert rows(strict_df, "total_active_premium") == [
        (Decimal(0),),
        (Decimal(0),),
        (None,),
        (None,),
    ]


def test_customer_return_is_first_lead_after_first_signed_date(spark):
    leads = [
        *(
            make_lead(lead_id, f"{name}@x.example")
            for lead_id, name in enumerate("abcd", start=1)
        ),
        make_lead(11, "a@x.example", "2024-05-31"),
        make_lead(12, "b@x.example", "2025-05-31", source="direct"),
        make_lead(13, "c@x.example", "2024-06-01", "leben"),
        make_lead(14, "c@x.example", "2024-06-01", "auto"),
        make_lead(15, "d@x.example", "2024-06-02"),
    ]
    contracts = [
        make_contract(1, 1),
        make_contract(2, 2, "b@x.example"),
        make_contract(3, 3, "c@x.example"),
        make_contract(4, 99, "d@x.example"),
    ]
    customers = build_layers(spark, leads, contracts).customers
    assert rows(
        customers,
        "customer_email",
        "days_to_return",
        "return_source",
        "return_vertical",
    ) == [
        ("a@x.example", None, None, None),
        ("b@x.example", 365, "direct", "same"),
        ("c@x.example", 1, "google", "new"),
        ("d@x.example", 2, "google", "unknown"),
    ]
