"""Check reports and profiles of twenty leads and seven contracts against hand-calculated results.

All people are fictional. One channel has sixteen leads so that several rates fall exactly on a rounding tie.
"""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from tests.awkward_data import write_tables
from tests.support import assert_same_rows, make_contract, make_lead
from touchline.queries.catalog import all_queries

JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))

LEADS = [
    make_lead(1, "ann@x", "2024-01-01", source="newsletter"),
    make_lead(2, "ann@x", "01/10/2024"),
    make_lead(3, "ann@x", "2024-03-01", source="direct"),
    make_lead(4, "bob@x", "2024-01-20"),
    make_lead("004", " BOB@x ", "20.01.2024"),
    make_lead(5, "bob@x", "05.02.2024", "leben", "newsletter"),
    make_lead(6, "cat@x", "2024-01-05"),
    make_lead(7, "cat@x", "2024-01-08"),
    make_lead(8, "cat@y", "2024-02-29", vertical=None),
    make_lead(9, "dan@x", "2024-01-05"),
    make_lead(9, "dan@x", "2024-01-05", region="Tirol"),
    *(make_lead(lead_id, "eve@x", "2024-01-31") for lead_id in range(10, 20)),
    make_lead(20, None, None, source=" "),
]
CONTRACTS = [
    *[make_contract(101, 2, "ann@x", "01/15/2024", "200")] * 2,
    make_contract(102, 4, "bob@x", "2024-01-20", "100,5", "cancelled"),
    make_contract(103, 6, "cat@x", "2024-01-12", None, "pending"),
    make_contract(104, 9, "dan@x", "2024-01-13", "-10", None),
    make_contract(105, 5, "bob@x", "2024-03-15", "50.50"),
    make_contract(106, None, "fay@x", "2024-02-01", "49.50"),
    make_contract(107, 99, "ann@x", "2024-02-01", "12 EUR"),
]

# Query name -> (SQL pipe operators that select the part of the result to compare, expected rows).
EXAMPLES = {
    "lead_report": ("SELECT *", [(20, 7, 13, 5, 2, 25.0)]),
    "rate_without_pending": ("SELECT *", [(20, 5, 25.0, 3, 15.0)]),
    "time_to_sign_by_channel": (
        "SELECT *",
        [("google", 3, 5.0, 4, 4.3), ("newsletter", 2, 26.5, 1, 39.0)],
    ),
    "kpi_report": (
        "SELECT *",
        [(6, 5, 500 / 6, 5, 2, 40.0, 20, Decimal("250.5"), 12.525, 5, 2, 40.0)],
    ),
    "conversion_paths": (
        "SELECT *",
        [
            ("google", 2, 4.0),
            ("google > google", 1, 7.0),
            ("newsletter", 1, 39.0),
            ("newsletter > google", 1, 14.0),
        ],
    ),
    "conversion_by_touch_count": (
        "SELECT *",
        [
            ("0", 1, 1, 100.0),
            ("1", 2, 1, 50.0),
            ("2", 2, 2, 100.0),
            ("3 or more", 2, 1, 50.0),
        ],
    ),
    "channel_performance": (
        "SELECT *",
        [
            ("google", 16, 4, 25.0, 10.2, 49.5, 3, 18.8, 1),
            ("newsletter", 2, 1, 50.0, 9.5, 90.5, 2, 100.0, 1),
        ]
        + [
            (channel, 1, 0, 0.0, 0.0, 79.3, 0, 0.0, 0)
            for channel in ("direct", "unknown")
        ],
    ),
    "channel_scorecard": (
        "WHERE conversions > 0",
        [
            ("google", 16, 4, 1, 1, 1, 13.0, 0.0, 6.3, 1.1, 28.3),
            ("newsletter", 2, 1, 1, 0, 0, 25.0, 125.0, 50.0, 9.5, 90.5),
        ],
    ),
    "outcomes_per_100_leads": (
        "WHERE channel IN ('google', 'unknown') |> DROP channel",
        [
            ("active", 1, 6.25),
            ("pending", 1, 6.25),
            ("cancelled", 1, 6.25),
            ("no_conversion", 12, 75.0),
        ],
    ),
    "vertical_scorecard": (
        "SELECT *",
        [
            ("auto", 18, 4, 22.2, 11.0, 25.0, 200.0),
            ("leben", 1, 1, 100.0, 51.0, 100.0, 51.0),
            ("unknown", 1, 0, 0.0, 0.0, None, None),
        ],
    ),
    "lead_month_cohorts": (
        "DROP model",
        2
        * [
            (JAN, True, 16, 4, 25.0),
            (FEB, False, 2, 1, 50.0),
            (MAR, False, 1, 0, 0.0),
            (None, None, 1, 0, 0.0),
        ],
    ),
    "customer_summary": ("SELECT *", [(7, 5, 3, 2, 300, 100.0, 100.0)]),
    "lifecycle_segments": (
        "SELECT *",
        [
            (
                "newsletter",
                "conversion",
                "new journey, same vertical",
                "later conversion",
                1,
            ),
            (
                "google",
                "conversion",
                "new journey, new vertical",
                "later conversion",
                1,
            ),
            ("google", "conversion", "no new journey", "no later conversion", 2),
            ("google", "no conversion", None, None, 2),
            (None, "conversion", "no new journey", "no later conversion", 1),
        ],
    ),
    "return_behaviour": (
        "SELECT *",
        [("same", 1, 46.0, 46, 46, 0, 0, 1), ("new", 1, 16.0, 16, 16, 0, 1, 0)],
    ),
    "preview_rows": ("SELECT lead_id", [(1,), (2,), (3,), (4,), (5,)]),
    "follow_up_leads": (
        "SELECT place, lead_id",
        list(enumerate([3, 8, *range(10, 18)], 1)),
    ),
    "longest_journeys": (
        "SELECT place, journey_id, path, is_complete",
        [
            (1, 10, " > ".join(["google"] * 10), True),
            (2, 1, "newsletter > google", True),
            (3, 6, "google > google", True),
            (4, 9, "google", True),
            (5, 4, "google", True),
        ],
    ),
    "busiest_cohorts": (
        "SELECT place, vertical, source, lead_month, leads",
        [
            (1, "auto", "google", JAN, 15),
            (2, "auto", "newsletter", JAN, 1),
            (3, "leben", "newsletter", FEB, 1),
            (4, "unknown", "google", FEB, 1),
            (5, "auto", "direct", MAR, 1),
        ],
    ),
    "top_customers": (
        "SELECT place, customer_email",
        list(
            enumerate(
                ["ann@x", "bob@x", "fay@x", "cat@x", "cat@y", "dan@x", "eve@x"], 1
            )
        ),
    ),
    "table_overview": (
        "SELECT dataset, row_count",
        [
            ("raw_leads", 22),
            ("raw_conversions", 8),
            ("stage_leads", 22),
            ("stage_conversions", 7),
        ],
    ),
    "column_overview": (
        "WHERE column_name IN ('source', 'region') |> DROP dataset",
        [("source", 22, 1, 1 / 22, True, 3), ("region", 22, 0, 0.0, False, 2)],
    ),
    "shape_profile": (
        "WHERE column_name = 'premium' AND is_mixed |> SELECT shape, row_count",
        [
            ("999", 2),
            ("999,9", 1),
            ("(empty)", 1),
            ("-99", 1),
            ("99.99", 2),
            ("99\N{OPEN BOX}A", 1),
        ],
    ),
    "categorical_value_counts": (
        "WHERE column_name IN ('source', 'lead_id') AND dataset = 'raw_leads' |> SELECT category, row_count",
        [("google", 18), ("newsletter", 2), ("direct", 1), ("(missing)", 1)],
    ),
    "email_normalization_funnel": (
        "SELECT *",
        [("raw", 9), ("trimmed", 9), ("trimmed + lower-case", 8)],
    ),
    "date_format_evidence": (
        "WHERE shape != '9999-99-99'",
        [("99.99.9999", evidence, 1) for evidence in ("dd.MM.yyyy", "ambiguous")]
        + [("99/99/9999", evidence, 1) for evidence in ("MM/dd/yyyy", "ambiguous")],
    ),
    "infer_date_formats": (
        "WHERE verdict = 'inferred' |> DROP shape, verdict",
        [("yyyy-MM-dd", 5, 24, 24), ("dd.MM.yyyy", 1, 2, 2), ("MM/dd/yyyy", 1, 3, 3)],
    ),
    "compare_date_strategies": (
        "WHERE column_name = 'created_at' |> SELECT strategy, parsed, failed, differing, latest",
        [
            ("by_shape", 21, 0, 0, MAR),
            ("fixed", 1, 20, 20, date(2024, 1, 10)),
            ("guess", 21, 0, 1, date(2024, 5, 2)),
        ],
    ),
    "date_parse_audit": (
        "SELECT *",
        [
            ("created_at", 21, 0, JAN, MAR),
            ("signed_date", 8, 0, date(2024, 1, 12), date(2024, 3, 15)),
        ],
    ),
    "misread_dates": (
        "SELECT *",
        [("created_at", "05.02.2024", date(2024, 2, 5), date(2024, 5, 2), 87, 1)],
    ),
    "slash_date_convention_check": (
        "SELECT *",
        [("month-first", 6, 0, 0, 0, 39), ("day-first", 6, 1, 0, 0, 39)],
    ),
    "monthly_event_volume": (
        "SELECT event_month, left(event, 4), event_count",
        [
            (JAN, "lead", 18),
            (FEB, "lead", 2),
            (MAR, "lead", 1),
            (JAN, "cont", 5),
            (FEB, "cont", 2),
            (MAR, "cont", 1),
        ],
    ),
    "premium_parse_audit": ("SELECT *", [(7, 2, 1, 1, Decimal("100.5"))]),
    "premium_summary": (
        "WHERE status IS NULL |> DROP status, stddev",
        [
            (True, 6, 590.5 / 6, -10, 49.75, 75.5, 175.125, 200),
            (False, 1, -10.0, -10, -10.0, -10.0, -10.0, -10),
        ],
    ),
    "premium_exceptions": (
        "SELECT conversion_id, problem",
        [(103, "missing"), (104, "negative"), (107, "unreadable")],
    ),
    "duplicate_summary": (
        "SELECT *",
        [("raw_leads", 22, 1, 2, 2), ("raw_conversions", 8, 1, 2, 1)],
    ),
    "duplicate_lead_rows": (
        "SELECT lead_id, region",
        [(4, "Wien"), (4, "Wien"), (9, "Wien"), (9, "Tirol")],
    ),
    "duplicate_conflict_share": (
        "SELECT *",
        [
            ("region", 2, 1, 0.5),
            *(
                (name, 2, 0, 0.0)
                for name in ("email", "vertical", "source", "created_at")
            ),
        ],
    ),
    "leads_per_person_distribution": ("SELECT *", [(1, 2), (2, 2), (3, 1), (10, 1)]),
    "multi_domain_leads": (
        "SELECT lead_id, local_name, domains",
        [(6, "cat", 2), (7, "cat", 2), (8, "cat", 2)],
    ),
    "link_status_summary": (
        "SELECT *",
        [
            ("leads", 20, 20, 1, 20, None, None),
            ("matched", 5, 5, 2, 9, 5, 5),
            ("lead_id missing", 1, 0, None, None, None, None),
            ("lead_id not in leads", 1, 1, 99, 99, None, None),
        ],
    ),
    "link_cardinality": ("SELECT *", [(1, 6)]),
    "estimate_attribution_window": ("SELECT *", [(5, 2, 0, 7.0, 39)]),
    "lag_histogram": (
        "SELECT *",
        [
            (0, 0, "linked", 1),
            (1, 5, "linked", 1),
            (6, 10, "linked", 2),
            (36, 40, "linked", 1),
        ]
        + [(1, 5, "other", 1), (11, 15, "other", 1)],
    ),
    "window_sensitivity": (
        "SELECT *",
        [(14, 4, 2), (28, 4, 2), *((days, 5, 2) for days in (40, 55, 56, 70, 120))],
    ),
    "leads_after_linked": (
        "SELECT *",
        [(103, 6, date(2024, 1, 5), date(2024, 1, 12), 1, 7, date(2024, 1, 8))],
    ),
    "days_to_next_lead": ("SELECT *", [(101, 3, 46)]),
}


@pytest.fixture(scope="module")
def answers(spark, tmp_path_factory) -> dict[str, Future]:
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        {"raw_leads": LEADS, "raw_conversions": CONTRACTS},
    )

    def run_query(name: str) -> list:
        result_df = all_queries()[name](spark, data_dir)
        return spark.sql(
            f"FROM {{result}} |> {EXAMPLES[name][0]}", result=result_df
        ).collect()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in EXAMPLES}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_calculated_rows(answers, name):
    assert_same_rows(answers[name].result(), EXAMPLES[name][1])
