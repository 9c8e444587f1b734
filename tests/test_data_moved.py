"""Tests for how much data the jobs shuffle, broadcast and store per input row."""

from __future__ import annotations

import re
from datetime import datetime

import pytest
from pyspark.sql.functions import expr

from tests.support import (
    configured,
    make_contract,
    build_layers,
    make_lead,
    physical_plan,
    rows,
    sum_stage_metric,
)
from touchline.models.scores import build_lead_examples
from touchline.operators.customers import customer_lifecycle
from touchline.operators.journeys import customer_journeys
from touchline.operators.linking import with_attributed_vertical
from touchline.operators.skew import HOT_KEY_ROWS_CONF
from touchline.plans.editions import CohortEditions
from touchline.plans.layers import Layers
from touchline.plans.refresh import LazyTables, aggregate_mart_builders
from touchline.profiling.columns import normalization_funnel
from touchline.quality.assertions import (
    check_contract_email,
    check_linked_is_last_touch,
)
from touchline.quality.report import quality_report, rule_violations
from touchline.quality.rules import Rule
from touchline.queries import marts, reports
from touchline.sources.scratch import materialize

NUM_LEADS = 20_000


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write a year of synthetic monthly loads. A fifth of the leads share one email, and a seventh convert."""
    folder = str(tmp_path_factory.mktemp("year"))
    base_df = spark.range(0, NUM_LEADS, 1, 4).selectExpr(
        "string(id) AS lead_id",
        "if(id % 5 = 0, 'nobody', string(id)) || '@x.example' AS email",
        "timestamp_ntz'2024-01-02' + make_ym_interval(0, int(id % 12)) AS _loaded_at",
    )
    date_expr = "left(string(_loaded_at), 10)"
    leads = base_df.selectExpr(
        "*",
        "'auto' vertical",
        "'google' source",
        f"{date_expr} created_at",
        "'Wien' region",
    )
    leads.write.parquet(f"{folder}/raw_leads.parquet")
    conversion_exprs = (
        "lead_id conversion_id",
        "'1' premium",
        f"{date_expr} signed_date",
        "'active' status",
    )
    base_df.filter("bigint(lead_id) % 7 = 0").selectExpr(
        "*", *conversion_exprs
    ).write.parquet(f"{folder}/raw_conversions.parquet")
    return folder


@pytest.fixture(scope="module")
def layers(spark, data_dir):
    return Layers.read(spark, data_dir)


@pytest.fixture(scope="module")
def mart(layers):
    return layers.stored_mart


@pytest.fixture(scope="module")
def varied(layers):
    """Return layers for the same leads with synthetic categorical values, about 2% null and 2% unique."""
    label_columns = {
        name: expr(
            f"CASE pmod(xxhash64(lead_id, '{name}'), 50) WHEN 0 THEN NULL WHEN 1 THEN lead_id "
            f"ELSE repeat('{name}', 1 + pmod(hash(lead_id, '{name}'), 5)) END"
        )
        for name in ("vertical", "source", "region")
    }
    return Layers(layers.raw_leads.withColumns(label_columns), layers.raw_conversions)


def shuffle_bytes_ratio(spark, build_optimized, build_baseline) -> float:
    """Return the ratio of optimized to baseline shuffle bytes, asserting that both builds produce the same rows."""
    results = []
    optimized_bytes = measure_shuffle_per_lead(
        spark, lambda: results.append(rows(build_optimized())), "shuffleWriteBytes"
    )
    baseline_bytes = measure_shuffle_per_lead(
        spark, lambda: results.append(rows(build_baseline())), "shuffleWriteBytes"
    )
    assert results[0] == results[1]
    return optimized_bytes / baseline_bytes


def measure_shuffle_per_lead(spark, action, metric="shuffleWriteRecords") -> float:
    with configured(
        spark, {HOT_KEY_ROWS_CONF: "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        return sum_stage_metric(spark, metric, action) / NUM_LEADS


def test_twelve_editions_shuffle_about_as_much_as_one(spark, data_dir):
    assert (
        measure_shuffle_per_lead(
            spark, lambda: marts.cohort_restatements(spark, data_dir).collect()
        )
        < 4
    )


def test_late_arriving_rows_restate_editions_across_backfill_passes(
    spark, tmp_path, monkeypatch, any_size
):
    monkeypatch.setattr("touchline.plans.editions.EDITIONS_PER_PASS", 3)
    may, june, july, august = (datetime(2024, month, 28) for month in (5, 6, 7, 8))
    leads = [
        make_lead(1, at=may),
        make_lead(2, day="2024-05-09", source="direct", at=july),
        make_lead(2, "b@x.example", at=august),
    ]
    editions = CohortEditions(spark, str(tmp_path))
    as_of_dates = editions.backfill(
        build_layers(spark, leads * 3, [make_contract(7, 1, at=june)] * 3)
    )
    assert rows(
        editions.read(as_of_dates).selectExpr(
            "month(as_of)", "source", "leads", "conversions"
        )
    ) == [
        (5, "google", 1, 0),
        (6, "google", 1, 1),
        (7, "direct", 1, 1),
        (7, "google", 1, 0),
        (8, "google", 1, 1),
        (8, "unknown", 1, 0),
    ]


def test_journeys_shuffle_email_once_per_lead(spark, mart, capsys):
    customer_journeys(mart).explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*email.*)\]", capsys.readouterr().out
    )
    assert (
        len(exchange_inputs) == 1
        and "person#" not in exchange_inputs[0]
        and "track#" not in exchange_inputs[0]
    )


def test_contract_email_check_reshuffles_only_referenced_leads(spark, layers):
    assert (
        measure_shuffle_per_lead(
            spark,
            check_contract_email(
                layers.cleaned_conversions, layers.staged_leads
            ).collect,
        )
        < 2
    )


def test_materialize_uses_zstd_unless_codec_is_configured(spark):
    assert all(".zstd." in path for path in materialize(spark.range(3)).inputFiles())
    with configured(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        assert all(
            ".snappy." in path for path in materialize(spark.range(3)).inputFiles()
        )


def test_lead_deduplication_uses_map_side_aggregation_only_with_hot_key(spark):
    def has_map_side_aggregation() -> bool:
        plan = physical_plan(
            build_layers(spark, [make_lead(1)] * 5, [make_contract(7, 1)]).mart
        )
        return bool(
            re.search(
                r"Exchange hashpartitioning\(lead_id.*\n.*partial_max\(email", plan
            )
        )

    assert not has_map_side_aggregation()
    with configured(spark, {HOT_KEY_ROWS_CONF: "2"}):
        assert has_map_side_aggregation()


def test_customer_mart_shuffles_each_lead_once(spark, layers, mart):
    contracts = materialize(with_attributed_vertical(layers.contracts, mart))
    assert (
        measure_shuffle_per_lead(
            spark, lambda: materialize(customer_lifecycle(mart, contracts))
        )
        < 1.5
    )


def test_contracts_are_not_broadcast_regardless_of_size_estimate(layers, mart):
    joins = [
        layers.mart,
        with_attributed_vertical(layers.contracts, mart),
        check_linked_is_last_touch(mart, layers.contracts),
        check_contract_email(layers.staged_conversions, layers.staged_leads),
    ]
    assert not [join for join in joins if "Broadcast" in physical_plan(join)]


def test_lead_mart_rules_avoid_extra_shuffle_for_skewed_email(spark, data_dir):
    tables = LazyTables(Layers.read(spark, data_dir))
    rules = [Rule(1, "marts", "lead_attribution", "not_null", ("email",))]
    assert (
        measure_shuffle_per_lead(
            spark, lambda: rule_violations(tables, rules).collect()
        )
        < 3
    )


def test_mart_refresh_shuffles_each_lead_four_times(spark, data_dir):
    assert (
        measure_shuffle_per_lead(
            spark, lambda: marts.refresh_marts(spark, data_dir).collect()
        )
        < 5.5
    )


def test_kpi_report_shuffles_each_lead_four_times(spark, data_dir):
    assert (
        measure_shuffle_per_lead(
            spark, lambda: reports.kpi_report(spark, data_dir).collect()
        )
        < 5.5
    )


def test_lead_examples_aggregate_only_converted_leads(spark, mart):
    assert measure_shuffle_per_lead(spark, lambda: build_lead_examples(mart)) < 0.5


def test_normalization_funnel_shuffles_distinct_values_once_and_scales_partitions(
    spark, layers, monkeypatch
):
    assert (
        measure_shuffle_per_lead(
            spark, lambda: normalization_funnel(layers.exports).collect()
        )
        < 1.2
    )
    monkeypatch.setattr("touchline.profiling.columns._VALUES_PER_TASK", 20)
    assert re.search(
        r"hashpartitioning\(family#\d+, 1142\)",
        physical_plan(normalization_funnel(layers.exports)),
    )


def test_dictionary_encoding_reduces_stored_lead_mart_shuffle_bytes(spark, varied):
    fresh_layers = Layers(varied.raw_leads, varied.raw_conversions)
    assert (
        shuffle_bytes_ratio(
            spark, lambda: fresh_layers.stored_mart, lambda: fresh_layers.mart
        )
        < 0.8
    )


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_unique_and_relationship_rules_shuffle_shared_key_once(spark, kind):
    tables = {
        "stage_leads": spark.range(NUM_LEADS).selectExpr(
            "CASE WHEN id > 1 THEN greatest(id, 4) END AS lead_id"
        ),
        "stage_conversions": spark.range(6).selectExpr(
            f"{kind}(nullif(greatest(id, 2), 3)) AS lead_id"
        ),
    }
    rules = [
        Rule(1, "staging", "stage_leads", "unique", ("lead_id",)),
        Rule(
            2,
            "staging",
            "stage_conversions",
            "relationship",
            ("lead_id",),
            ("stage_leads", "lead_id"),
        ),
    ]
    assert rows(rule_violations(tables, rules)) == [
        (1, "lead_id", "4", 3),
        (2, "lead_id", "2", 3),
    ]
    assert rows(quality_report(tables, rules), "rule_id", "failures", "table_rows") == [
        (1, 1, NUM_LEADS),
        (2, 3, 6),
    ]
    assert (
        measure_shuffle_per_lead(
            spark, lambda: rule_violations(tables, rules).collect()
        )
        < 1.1
    )


def test_dictionary_encoding_reduces_journey_mart_shuffle_bytes(spark, varied):
    build = aggregate_mart_builders(varied, varied.stored_mart)["customer_journeys"]
    assert (
        shuffle_bytes_ratio(spark, build, lambda: customer_journeys(varied.stored_mart))
        < 0.85
    )


def test_dictionary_encoding_reduces_customer_mart_shuffle_bytes(spark, varied):
    build = aggregate_mart_builders(varied, varied.stored_mart)["customer_lifecycle"]
    contracts = with_attributed_vertical(varied.contracts, varied.stored_mart)
    assert (
        shuffle_bytes_ratio(
            spark, build, lambda: customer_lifecycle(varied.stored_mart, contracts)
        )
        < 0.9
    )
