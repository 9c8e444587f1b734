from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import date

import pytest

from tests.support import connect_duckdb, build_layers, make_lead, rows, fetch_sql_rows
from touchline.plans.layers import Layers
from touchline.plans.profile import learn_date_formats
from touchline.profiling import columns
from touchline.quality import checks
from touchline.quality.report import quality_report, rule_violations
from touchline.quality.rules import Rule, read_rules, with_baselines
from touchline.quality.standard import standard_rules
from touchline.queries import profiles
from touchline.settings import Settings
from touchline.sources.tables import create_control_table, read_table


@pytest.fixture
def table(spark):
    data = [
        (1, "a", 5, "1,5"),
        (1, "a", 0, "n/a"),
        (2, "z", 11, " "),
        (None, "z", None, None),
        (None, None, -1, "7"),
    ]
    return create_control_table(
        spark, data, "id int, kind string, size int, text string"
    )


def test_each_check_returns_its_violations(spark, table):
    assert checks.check_not_null(table, "id").count() == 2
    assert rows(checks.check_unique(table, "id")) == [(1, 2)]
    assert rows(checks.check_unique_combination(table, ["id", "kind"])) == [(1, "a", 2)]
    assert rows(checks.check_accepted_values(table, "kind", ["a"])) == [("z", 2)]
    assert rows(checks.check_accepted_values(table, "kind", [])) == [("a", 2), ("z", 2)]
    assert rows(checks.check_relationship(table, "id", spark.range(2), "id"), "id") == [
        (2,)
    ]
    assert rows(checks.check_range(table, "size", 0, 5), "size") == [(-1,), (11,)]
    assert rows(checks.check_range(table, "size", high=5), "size") == [(11,)]
    assert rows(checks.check_expression(table, "size >= id"), "size") == [(0,)]
    assert rows(checks.check_shape(table, "text", ["9", "9,9"]), "text", "shape") == [
        ("n/a", "a/a")
    ]
    assert rows(checks.check_parses_as_decimal(table, "text"), "text") == [("n/a",)]


def test_accepted_values_support_special_characters(spark):
    special_values = [
        "it's",
        "back\\slash",
        "${env:HOME}",
        "%",
        "line\nbreak",
        "\\u0041",
    ]
    df = create_control_table(
        spark, [(text,) for text in [*special_values, "A"]], "text string"
    )
    assert rows(checks.check_accepted_values(df, "text", special_values)) == [("A", 1)]


def test_known_issue_warns_until_baseline_is_exceeded(table):
    not_null_rule = Rule(1, "raw", "t", "not_null", ("id",))
    rules = [
        replace(not_null_rule, rule_id=1, baseline_per_mille=400),
        replace(not_null_rule, rule_id=2, baseline_per_mille=399),
        replace(not_null_rule, rule_id=3, severity="warn"),
        Rule(4, "raw", "t", "expression", ("size",), ("size < 100",)),
        Rule(5, "raw", "t", "integer", ("text",)),
    ]
    report_rows = rows(
        quality_report({"t": table}, rules), "rule_id", "failures", "verdict"
    )
    assert report_rows == [
        (1, 2, "warn"),
        (2, 2, "error"),
        (3, 2, "warn"),
        (4, 0, "pass"),
        (5, 2, "error"),
    ]
    assert rows(rule_violations({"t": table}, rules[2:])) == [
        (3, "id", None, 2),
        (5, "text", "1,5", 1),
        (5, "text", "n/a", 1),
    ]
    assert (
        quality_report({"t": table}, []).isEmpty()
        and rule_violations({"t": table}, []).isEmpty()
    )


def test_absolute_baseline_overrides_rate_baseline(table):
    rules = [
        Rule(i, "raw", "t", "not_null", ("id",), baseline_per_mille=500 * i)
        for i in range(3)
    ]
    report_df = quality_report({"t": table}, with_baselines(rules, {0: 2, 1: 1}))
    assert rows(report_df, "rule_id", "verdict") == [
        (0, "warn"),
        (1, "error"),
        (2, "warn"),
    ]


def test_report_failure_counts_match_individual_checks(spark, table):
    parent_df = spark.range(2)
    violations_by_rule = {
        Rule(1, "raw", "t", "unique", ("id",)): checks.check_unique(table, "id"),
        Rule(2, "raw", "t", "unique", ("id", "kind")): checks.check_unique_combination(
            table, ["id", "kind"]
        ),
        Rule(
            3, "raw", "t", "accepted_values", ("kind",), ("a",)
        ): checks.check_accepted_values(table, "kind", ["a"]),
        Rule(
            4, "raw", "t", "relationship", ("id",), ("p", "id")
        ): checks.check_relationship(table, "id", parent_df, "id"),
        Rule(5, "raw", "t", "range", ("text",), max_value=5): checks.check_range(
            table, "text", high=5
        ),
    }
    range_rules = [
        Rule(100 + i, "raw", "t", "range", ("size",), max_value=70 - i)
        for i in range(70)
    ]
    expected = [
        (rule.rule_id, violations_df.count(), 5)
        for rule, violations_df in violations_by_rule.items()
    ]
    expected += [
        (rule.rule_id, sum(size > rule.max_value for size in (5, 11)), 5)
        for rule in range_rules
    ]
    report_df = quality_report(
        {"t": table, "p": parent_df}, [*violations_by_rule, *range_rules]
    )
    assert rows(
        report_df, "rule_id", "failures", "table_rows"
    ) == expected and expected[4] == (5, 1, 5)


def test_report_supports_custom_assertions(table):
    rule = Rule(1, "raw", "t", "assertion", rule_args=("no_z",))
    report_df = quality_report(
        {"t": table},
        [rule],
        own_assertions={"no_z": lambda tables: tables["t"].filter("kind = 'z'")},
    )
    assert rows(report_df, "failures", "table_rows", "verdict") == [(2, 5, "error")]


def test_rejects_unknown_rule_kinds_and_assertions(table):
    with pytest.raises(ValueError, match="rule_kind"):
        Rule(1, "raw", "t", "notnull", ("id",))
    with pytest.raises(ValueError, match="unknown assertion"):
        quality_report(
            {"t": table},
            [Rule(1, "raw", "t", "assertion", rule_args=("check_everything",))],
        )


def test_standard_rules_match_sample_rules(spark, sample_dir):
    def normalize_rules(rules: list[Rule]) -> Counter:
        return Counter(
            replace(rule, rule_id=0, rule_args=tuple(sorted(rule.rule_args)))
            for rule in rules
        )

    assert normalize_rules(standard_rules()) == normalize_rules(
        read_rules(read_table(spark, sample_dir, "quality_rules"))
    )


def test_profiles_work_on_any_table(table):
    tables = {"t": table.select("kind", "text")}
    assert rows(columns.table_overview(tables)) == [
        ("t", 5, 2, "kind string, text string")
    ]
    assert rows(
        columns.categorical_value_counts(tables, 2), "category", "row_count"
    ) == [
        ("(missing)", 1),
        ("a", 2),
        ("z", 2),
    ]
    assert columns.categorical_value_counts(tables, 0).isEmpty()
    mixed_shapes_df = columns.shape_profile({"t": tables["t"].dropna()}).filter(
        "is_mixed"
    )
    assert rows(mixed_shapes_df, "column_name", "shape") == [
        ("text", "9,9"),
        ("text", "a/a"),
        ("text", "\N{OPEN BOX}"),
    ]


def test_table_overview_counts_rows_before_and_after_staging(spark, awkward_dir):
    with connect_duckdb(awkward_dir) as conn:
        expected = {
            row[:2]
            for row in fetch_sql_rows(conn, "refresh_marts")
            if row[0].startswith(("raw", "stage"))
        }
    assert (
        set(rows(profiles.table_overview(spark, awkward_dir), "dataset", "row_count"))
        == expected
    )


def test_date_format_inference_writes_settings_and_reports_conflicts(
    spark, tmp_path, caplog
):
    raw_dates = ["31/01/2025", "01/02/2025", "13-01-2025", "01-13-2025", "2025-01-02"]
    layers = build_layers(
        spark,
        [
            make_lead(lead_id, day=raw_date)
            for lead_id, raw_date in enumerate(raw_dates)
        ],
    )
    verdicts = rows(learn_date_formats(layers, str(tmp_path)), "shape", "verdict")
    assert verdicts == [
        ("99-99-9999", "conflict"),
        ("99/99/9999", "inferred"),
        ("9999-99-99", "undecided"),
    ]
    assert [
        record.levelname
        for record in caplog.records
        if "99-99-9999" in record.getMessage()
    ] == ["ERROR"]

    inferred_settings = Settings.from_json((tmp_path / "settings.json").read_text())
    staged_df = Layers(
        layers.raw_leads, layers.raw_conversions, inferred_settings
    ).staged_leads
    assert rows(staged_df.dropna(), "created_at") == [
        (date(2025, 1, 31),),
        (date(2025, 2, 1),),
    ]
