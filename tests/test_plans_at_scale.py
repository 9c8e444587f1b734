"""Physical plan tests: column pruning, scan and shuffle counts, and hot key splitting."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    configured,
    physical_plan,
    written_plans,
)
from touchline.operators.attribution import (
    AttributionHotKeys,
    assign_touchpoints,
    lead_attribution,
)
from touchline.operators.journeys import customer_journeys
from touchline.operators.skew import HOT_KEY_ROWS_CONF, HotKeys, skew_safe_join
from touchline.plans.layers import Layers
from touchline.quality.report import quality_report, rule_violations
from touchline.quality.standard import standard_rules
from touchline.queries import marts, profiles, reports
from touchline.sources.scratch import materialize

NUM_LEADS = 30_000
SAMPLING_CONF = {**LARGE_SCALE_CONF, HOT_KEY_ROWS_CONF: "500"}


@pytest.fixture(scope="module")
def leads(spark):
    """Skewed leads: a third share one email across three dates, and a sixth have a null email."""
    return materialize(
        spark.range(0, NUM_LEADS, 1, 12).selectExpr(
            "id AS lead_id",
            "CASE WHEN id % 3 = 0 THEN 'nobody@x.example' WHEN id % 6 != 1 THEN id || '@x.example' END AS email",
            "date_add(date'2024-01-01', int(id % 9 * 10)) AS lead_date",
            "'auto' AS vertical",
            "if(id % 7 < 3, 'google', 'direct') AS source",
            "'Wien' AS region",
        )
    )


@pytest.fixture(scope="module")
def contracts(leads):
    converted_df = leads.filter("lead_id % 5 = 0")
    return converted_df.selectExpr(
        "lead_id AS conversion_id",
        "lead_id",
        "email",
        "1.00 AS premium",
        "lead_date + 35 AS signed_date",
        "'active' AS status",
    )


def test_detects_hot_email_and_bounds_timeline_size(spark, leads, contracts):
    with configured(spark, SAMPLING_CONF):
        hot_keys = AttributionHotKeys.find(leads, contracts)
        assert (
            list(hot_keys.emails.slices) == ["nobody@x.example"]
            and not hot_keys.named_leads
        )
        timeline_sizes_df = (
            assign_touchpoints(leads, contracts, 40, hot_keys)
            .groupBy("timeline")
            .count()
        )
        assert timeline_sizes_df.agg(F.max("count")).first()[0] < 1_000


def test_edge_case_dataset_triggers_hot_key_handling(spark, awkward_dir):
    layers = Layers.read(spark, awkward_dir)
    with configured(spark, LARGE_SCALE_CONF):
        hot_keys = AttributionHotKeys.find(
            layers.staged_leads, layers.cleaned_conversions
        )
    assert hot_keys.emails and hot_keys.named_leads


def test_hot_key_splitting_preserves_results(spark, leads, contracts):
    unsplit_df = materialize(
        lead_attribution(leads, contracts, hot=AttributionHotKeys(HotKeys(), HotKeys()))
    )
    expected_journeys = customer_journeys(unsplit_df).collect()
    with configured(spark, SAMPLING_CONF):
        assert_same_rows(
            lead_attribution(leads, contracts).collect(), unsplit_df.collect()
        )
        assert_same_rows(customer_journeys(unsplit_df).collect(), expected_journeys)


def test_aqe_splits_skewed_partitions_in_join_with_aggregate(spark, leads):
    aqe_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with configured(spark, {**LARGE_SCALE_CONF, **aqe_conf}):
        joined_df = skew_safe_join(leads, leads.groupBy("email").count(), ["email"])
        assert len(joined_df.collect()) == NUM_LEADS
        assert "skew=true" in physical_plan(joined_df)


def test_lead_mart_scans_each_input_once_and_shuffles_leads_twice(spark, sample_dir):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(marts.lead_attribution(spark, sample_dir))
    assert plan.count("FileScan") == 2
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)", plan)
    assert sorted(shuffle_keys) == ["conversion_id", "lead_id", "lead_id", "timeline"]


def test_report_prunes_unused_columns(spark, sample_dir):
    (scanned_columns,) = re.findall(
        r"FileScan parquet \[(lead_id.*?)\]",
        physical_plan(reports.vertical_scorecard(spark, sample_dir)),
    )
    assert re.findall(r"(\w+)#", scanned_columns) == [
        "lead_id",
        "email",
        "vertical",
        "created_at",
    ]


def test_hot_email_adds_one_scan_per_input_to_lead_mart(spark, sample_dir):
    layers = Layers.read(spark, sample_dir)
    hot_keys = AttributionHotKeys(HotKeys({"nobody@x.example": 8}), HotKeys())
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(
            lead_attribution(layers.leads, layers.contracts, hot=hot_keys)
        )
    assert plan.count("FileScan") == 4 and plan.count("Exchange hashpartitioning") <= 11


def test_customer_mart_deduplicates_leads_once(spark, sample_dir):
    with written_plans() as plans:
        plans.append(physical_plan(marts.customer_lifecycle(spark, sample_dir)))
    assert len(re.findall(r"FileScan parquet \[[^]]*created_at", "".join(plans))) == 1


def test_shape_profile_does_not_shuffle_raw_values(spark, sample_dir):
    with written_plans() as plans:
        profiles.shape_profile(spark, sample_dir)
    (shuffle_keys,) = re.findall(r"hashpartitioning\((.*?)\)", "".join(plans))
    assert re.findall(r"(\w+)#", shuffle_keys) == ["dataset", "column_name", "shape"]


def test_collect_list_is_used_only_for_per_journey_paths(leads, contracts):
    journeys_df = customer_journeys(materialize(lead_attribution(leads, contracts)))
    collect_list_lines = [
        line
        for line in physical_plan(journeys_df).splitlines()
        if "collect_list" in line
    ]
    assert collect_list_lines and all(
        re.search(r"keys=\[[^]]*session", line) for line in collect_list_lines
    )
    assert "collect_list" not in physical_plan(journeys_df.drop("path"))


@pytest.mark.parametrize("report", [quality_report, rule_violations])
def test_column_rules_share_one_scan_per_table(spark, sample_dir, report):
    rules = [
        rule
        for rule in standard_rules()
        if rule.layer != "marts" and rule.rule_kind != "assertion"
    ]
    assert (
        physical_plan(
            report(Layers.read(spark, sample_dir).source_tables, rules)
        ).count("FileScan")
        == 4
    )
