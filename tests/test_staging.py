from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tests.support import configured, make_contract, build_layers, make_lead, rows
from touchline.operators import cleaning
from touchline.settings import Settings
from touchline.sources.tables import create_control_table

NBSP = "\N{NO-BREAK SPACE}"


def staged_values(spark, column, field, values, settings=Settings()):
    """Stage one lead per value, passed to ``make_lead`` as ``field``, and return ``column`` in input order."""
    leads = [
        make_lead(lead_id, **{field: value}) for lead_id, value in enumerate(values)
    ]
    return [
        value
        for _, value in rows(
            build_layers(spark, leads, settings=settings).staged_leads,
            "lead_id",
            column,
        )
    ]


def test_each_date_shape_is_parsed_with_one_format(spark):
    expected = {
        "2025-03-04": date(2025, 3, 4),
        " 04.03.2025 ": date(2025, 3, 4),
        "03/04/2025": date(2025, 3, 4),
        "29.02.2024": date(2024, 2, 29),
        "1582-10-10": date(1582, 10, 10),
    }
    unparseable = [
        "19/03/2025",
        "2025/03/04",
        "4.3.2025",
        "29.02.2025",
        "01.01.0000",
        "2025-03-04\n",
        "２０２５-03-04",
        "",
    ]
    actual = staged_values(spark, "created_at", "day", [*expected, *unparseable])
    assert actual == [*expected.values(), *[None] * len(unparseable)]


def test_date_formats_are_configurable(spark):
    settings = Settings(
        date_formats={"99/99/9999": "dd/MM/yyyy", "9 Aa 9999": "d MMM yyyy"}
    )
    actual = staged_values(
        spark, "created_at", "day", ["19/03/2025", "4 Mar 2025", "2025-03-04"], settings
    )
    assert actual == [date(2025, 3, 19), date(2025, 3, 4), None]
    assert staged_values(
        spark, "created_at", "day", ["2025-03-04"], Settings(date_formats={})
    ) == [None]


def test_trims_only_spaces_and_non_breaking_spaces(spark):
    emails = [
        f" {NBSP} JÜRGEN@X.example{NBSP}",
        "\ta@x.example ",
        f"a{NBSP}b",
        f" {NBSP}",
        None,
    ]
    assert staged_values(spark, "email", "email", emails) == [
        "jürgen@x.example",
        "\ta@x.example",
        f"a{NBSP}b",
        None,
        None,
    ]


def test_ids_are_parsed_as_integers(spark):
    leads = [make_lead(" 007 "), make_lead(2**63 - 1), make_lead(" "), make_lead(None)]
    assert rows(build_layers(spark, leads).staged_leads, "lead_id") == [
        (7,),
        (2**63 - 1,),
        (None,),
        (None,),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("text", ["1.5", "x1", "\t1", "1e3", str(2**63)])
def test_malformed_id_fails_the_job(spark, text, ansi):
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(PySparkException, match="malformed lead_id"):
            build_layers(spark, [make_lead(text)]).staged_leads.collect()
        with pytest.raises(PySparkException, match="malformed conversion_id"):
            build_layers(
                spark, [], [make_contract(text, 1)]
            ).staged_conversions.collect()


def test_unparseable_premiums_become_null_not_zero(spark):
    expected = {
        "812,40": "812.40",
        " -5.005 ": "-5.01",
        "2,415": "2.42",
        "1E2": "100",
        "9999999999.99": "9999999999.99",
        "0.005": "0.01",
        "0." + "0" * 99 + "5e100": "5",
        **dict.fromkeys(["1e-10000", "-1e-99999999999", "0e50", "0e10000"], "0"),
    }
    unparseable = [
        "1.480,25",
        "12 EUR",
        "9999999999.995",
        "NaN",
        "٣",
        "1e99999999999",
        "1d",
        "",
        None,
    ]
    contracts = [
        make_contract(i, 1, premium=text)
        for i, text in enumerate([*expected, *unparseable])
    ]
    actual = [
        premium
        for _, premium in rows(
            build_layers(spark, [], contracts).staged_conversions,
            "conversion_id",
            "premium",
        )
    ]
    assert actual == [*map(Decimal, expected.values()), *[None] * len(unparseable)]


def test_deduplicates_normalized_contract_rows_and_keeps_conflicts(spark):
    contracts = [
        make_contract(1, 5, "a@x.example", "2024-05-31", "10.50", "active"),
        make_contract("01", " 5", " A@X.example", "31.05.2024", "10,5", "Aktiv "),
        make_contract(1, 5, "a@x.example", "2024-05-31", "10.50", "  "),
        make_contract(1, 5, "a@x.example", "2024-05-31", "10.50", None),
    ]
    layers = build_layers(spark, [], contracts)
    assert rows(layers.staged_conversions, "status") == [("",), ("active",), (None,)]
    assert rows(layers.contracts, "status") == [("",)]


def test_duplicate_leads_are_merged_by_consensus(spark):
    leads = [
        make_lead(1, "a@x.example", "2024-05-02", "auto", "google", None),
        make_lead(1, "b@x.example", "2024-05-01", None, "direct", None),
        make_lead(2, None, None, "auto", "google", "Wien"),
        make_lead(2, None, None, "Auto", "google", "unknown"),
        make_lead(None),
    ]
    assert rows(build_layers(spark, leads).leads) == [
        (1, "b@x.example", date(2024, 5, 1), "auto", "unknown", "unknown"),
        (2, None, None, "unknown", "google", "unknown"),
    ]


def test_value_shapes(spark):
    df = create_control_table(
        spark, [("Eva.MAIER7@x.at",), ("1 Ö",), ("",)], "text string"
    )
    assert rows(cleaning.with_value_shape(df, "text"), "shape") == [
        ("",),
        ("9 Ö",),
        ("Aa.A9@a.a",),
    ]
    assert rows(cleaning.with_value_shape(df, "text", display=True), "shape") == [
        ("(empty)",),
        ("9␣Ö",),
        ("Aa.A9@a.a",),
    ]


def test_deduplicate_by_key_keeps_whole_row_and_sorts_nulls_last(spark):
    df = create_control_table(
        spark,
        [(1, None, "a"), (1, 2, "c"), (1, 2, "b"), (2, None, None)],
        "key int, rank int, rest string",
    )
    assert rows(cleaning.deduplicate_by_key(df, ["key"], ["rank"])) == [
        (1, 2, "b"),
        (2, None, None),
    ]


def test_settings_round_trip_through_json_and_reject_negative_window():
    settings = Settings(window_days=7, status_synonyms={"storniert": "cancelled"})
    assert Settings.from_json(settings.to_json()) == settings
    with pytest.raises(ValueError):
        Settings(window_days=-1)
