"""Check the tables that jobs write, and that a rerun replaces the previous output."""

from __future__ import annotations

import re
from functools import partial

import pytest

from tests.support import assert_same_rows, connect_duckdb, rows, fetch_sql_rows
from touchline.plans.steps import run_concurrently
from touchline.plans.warehouse import Warehouse
from touchline.queries import deliveries, marts, models, profiles, quality, reports
from touchline.queries.sql import build_statement
from touchline.schemas import MART_KEYS
from touchline.sources.versions import get_latest_output_dir


def identity_mapping(names: str) -> dict[str, str]:
    return {name: name for name in names.split()}


# For each job, maps output table names to the SQL definitions they must match.
OUTPUTS_BY_JOB = {
    reports.lead_report: {"conversion_overview": "lead_report"}
    | identity_mapping(
        "preview_rows conversion_funnel time_to_sign_by_channel multi_touch_conversions follow_up_leads"
    ),
    reports.kpi_report: {"headline_kpis": "kpi_report"}
    | identity_mapping(
        "conversion_paths conversion_by_touch_count channel_performance lead_month_cohorts channel_scorecard"
    )
    | identity_mapping(
        "vertical_scorecard customer_summary lifecycle_segments lifecycle_flow return_behaviour"
    ),
    profiles.profile_exports: {
        "issues": "profile_exports",
        "shapes": "shape_profile",
        "missing_values": "missing_share",
        "categories": "categorical_value_counts",
        "duplicates": "duplicate_summary",
        "links": "link_status_summary",
        "attribution_window": "estimate_attribution_window",
        "date_formats": "infer_date_formats",
    },
    quality.quality_report: identity_mapping("quality_report"),
    profiles.infer_date_formats: {"date_formats": "infer_date_formats"},
    profiles.days_to_next_lead: {"contracts": "days_to_next_lead"},
    profiles.approx_distinct_customers: {},
    models.lead_propensity_scores: {},
    models.cancellation_risk_scores: {},
}


@pytest.fixture(scope="module")
def second_runs(spark, empty_dir, awkward_dir, tmp_path_factory) -> dict:
    """Each job's result and output directory after a run on empty tables and a rerun on the edge-case dataset."""
    output_root = tmp_path_factory.mktemp("outputs")

    def run_twice(job) -> tuple:
        output_dir = str(output_root / job.__name__)
        job(spark, empty_dir, output_dir)
        return job(spark, awkward_dir, output_dir), get_latest_output_dir(
            spark, output_dir
        )

    return dict(
        zip(
            OUTPUTS_BY_JOB,
            run_concurrently(
                spark, [partial(run_twice, job) for job in OUTPUTS_BY_JOB]
            ),
            strict=True,
        )
    )


@pytest.mark.parametrize("job", OUTPUTS_BY_JOB)
def test_rerun_replaces_previous_output(spark, awkward_dir, second_runs, job):
    result_df, output_dir = second_runs[job]
    assert not result_df.isEmpty()
    with connect_duckdb(awkward_dir) as conn:
        for table, sql_name in OUTPUTS_BY_JOB[job].items():
            assert_same_rows(
                spark.read.parquet(f"{output_dir}/{table}").collect(),
                fetch_sql_rows(conn, sql_name),
            )


def test_days_to_next_lead_writes_summary(spark, awkward_dir, second_runs):
    _, output_dir = second_runs[profiles.days_to_next_lead]
    with connect_duckdb(awkward_dir) as conn:
        relation = conn.sql(build_statement("days_to_next_lead"))
        expected = relation.aggregate(
            "count(*), min(days_to_next_lead), median(days_to_next_lead)"
        ).fetchall()
    assert rows(spark.read.parquet(f"{output_dir}/summary")) == expected


def test_delivery_audit_rerun_keeps_one_row_per_export(
    spark, empty_dir, awkward_dir, tmp_path
):
    deliveries.delivery_audit(spark, empty_dir, str(tmp_path))
    with connect_duckdb(awkward_dir) as conn:
        expected = fetch_sql_rows(conn, "delivery_audit")
    assert_same_rows(
        deliveries.delivery_audit(spark, awkward_dir, str(tmp_path)).collect(), expected
    )


def test_model_review_diffs_shorter_window_without_publishing_it(
    spark, awkward_dir, tmp_path
):
    expected = []
    with connect_duckdb(awkward_dir) as conn:
        for name, key_columns in MART_KEYS.items():
            statements = build_statement(name), re.sub(
                r"\b40\b", "28", build_statement(name)
            )
            tables = [
                conn.sql(statement).to_arrow_table().to_pylist()
                for statement in statements
            ]
            old, new = (
                {tuple(row.pop(col) for col in key_columns): row for row in table}
                for table in tables
            )
            pairs = [(old[key], new[key]) for key in old.keys() & new.keys()]
            num_changed = sum(before != after for before, after in pairs)
            counts = (
                len(new) - len(pairs),
                len(old) - len(pairs),
                num_changed,
                len(pairs) - num_changed,
            )
            expected += [
                (
                    name,
                    col,
                    sum(before[col] != after[col] for before, after in pairs),
                    *counts,
                )
                for col in pairs[0][0]
            ]
        expected_published = fetch_sql_rows(conn, "lead_attribution")

    assert_same_rows(
        marts.review_model_change(spark, awkward_dir, str(tmp_path)).collect(), expected
    )
    assert_same_rows(
        Warehouse(spark, str(tmp_path)).marts()["lead_attribution"].collect(),
        expected_published,
    )


def test_cohort_restatements_use_only_rows_loaded_by_as_of_date(
    spark, awkward_dir, empty_dir
):
    expected = []
    previous_kpis = {}
    default_kpis = (0, 0, 0, None)
    with connect_duckdb(awkward_dir) as conn:
        for table in ("raw_leads", "raw_conversions"):
            conn.execute(f"create table all_{table} as from {table}")
        for (as_of_date,) in conn.sql(
            "select distinct last_day(_loaded_at) from all_raw_leads order by 1"
        ).fetchall():
            for table in ("raw_leads", "raw_conversions"):
                snapshot_sql = (
                    f"from all_{table} where _loaded_at::date <= '{as_of_date}'"
                )
                conn.execute(f"create or replace view {table} as {snapshot_sql}")
            current_kpis = {
                row[:3]: (*row[3:5], row[6], row[10])
                for row in fetch_sql_rows(conn, "monthly_cohort_kpis")
            }
            for cohort in current_kpis.keys() | previous_kpis.keys():
                old, new = previous_kpis.get(cohort, default_kpis), current_kpis.get(
                    cohort, default_kpis
                )
                deltas = [new[i] - old[i] for i in range(3)]
                expected.append(
                    (as_of_date, *cohort, *new, *deltas, bool(old[3]) and any(deltas))
                )
            previous_kpis = current_kpis

    restatements_df = marts.cohort_restatements(spark, awkward_dir)
    assert_same_rows(restatements_df.collect(), expected)
    assert {dtype for name, dtype in restatements_df.dtypes if "premium" in name} == {
        "decimal(38,2)"
    }
    assert (
        any(row[-1] for row in expected)
        and marts.cohort_restatements(spark, empty_dir).isEmpty()
    )
