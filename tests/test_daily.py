from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    connect_duckdb,
    interrupted_at_commit,
    rows,
    fetch_sql_rows,
)
from touchline.plans import run_log, steps
from touchline.plans.baselines import KnownIssues
from touchline.plans.daily import DailyBuild
from touchline.plans.steps import RetryPolicy
from touchline.quality.rules import Rule
from touchline.queries import deliveries
from touchline.queries.assertions import query_assertions
from touchline.queries.sql import build_statement
from touchline.schemas import CONVERSION_COLUMNS, LEAD_COLUMNS
from touchline.sources.landing import Delivery

RULES = [
    Rule(1, "raw", "raw_conversions", "decimal", ("premium",)),
    Rule(2, "staging", "stage_conversions", "range", ("premium",), min_value=0),
    Rule(3, "marts", "lead_attribution", "range", ("premium",), max_value=100),
]


def make_delivery(
    tmp_path: Path, day: int, premium: str, lead_id: str = "1"
) -> Delivery:
    """Create a synthetic delivery with one lead and one contract."""
    folder = tmp_path / f"delivery-{day}"
    folder.mkdir(exist_ok=True)
    (folder / "leads.csv").write_text(
        f"{','.join(LEAD_COLUMNS)}\n{lead_id},a@x.example,auto,google,2025-01-01,Wien\n"
    )
    (folder / "conversions.csv").write_text(
        f"{','.join(CONVERSION_COLUMNS)}\n9,1,a@x.example,{premium},2025-01-02,active\n"
    )
    return Delivery(datetime(2025, 2, day), day, str(folder))


def make_daily_build(
    spark, tmp_path: Path, alerts: list | None = None, retries: int = 0
) -> DailyBuild:
    def record_alert(delivery: Delivery, message: str) -> None:
        if alerts is not None:
            alerts.append((delivery.delivery_id, message))

    return DailyBuild(
        spark,
        str(tmp_path / "state"),
        RULES,
        retry=RetryPolicy(retries, 60),
        on_failure=record_alert,
    )


def get_published_premium(build: DailyBuild) -> int:
    return build.warehouse.marts()["lead_attribution"].first().premium


def test_failure_in_any_layer_stops_run_without_blocking_later_runs(spark, tmp_path):
    backlog = [
        make_delivery(tmp_path, 1, "1,5"),
        make_delivery(tmp_path, 2, "20"),
        make_delivery(tmp_path, 3, "none"),
        make_delivery(tmp_path, 4, "-1"),
        make_delivery(tmp_path, 5, "50", lead_id="one"),
        make_delivery(tmp_path, 6, "600"),
        Delivery(datetime(2025, 2, 7), 7, str(tmp_path / "never-came")),
        make_delivery(tmp_path, 8, "80"),
    ]
    alerts: list[tuple] = []
    build = make_daily_build(spark, tmp_path, alerts)
    build.catch_up(reversed(backlog))

    assert rows(
        run_log.run_log(build),
        "delivery_id",
        "stopped_at",
        "live_delivery_id",
        "active_premium",
    ) == [
        (1, "load", None, None),
        (2, None, 2, 20),
        (3, "raw", 2, 20),
        (4, "staging", 2, 20),
        (5, "staging", 2, 20),
        (6, "marts", 2, 20),
        (7, "load", 2, 20),
        (8, None, 8, 80),
    ]
    assert not run_log.run_log(build).inputFiles()
    assert [delivery_id for delivery_id, _ in alerts] == [1, 3, 4, 5, 6, 7]
    assert rows(build.history.read(), "delivery_id", "premium") == [
        (2, 20),
        (6, 600),
        (8, 80),
    ]
    assert rows(
        run_log.rule_results(build).filter("verdict = 'error'"),
        "delivery_id",
        "rule_id",
    ) == [(3, 1), (4, 2), (6, 3)]
    audit = run_log.row_count_audit(build).filter("dataset = 'customer_journeys'")
    assert rows(audit, "delivery_id", "previous_count", "change_pct") == [
        (2, None, None),
        (6, 1, 0.0),
        (8, 1, 0.0),
    ]


def test_run_resumes_after_crash_at_any_commit(spark, tmp_path):
    backlog = [make_delivery(tmp_path, 1, "10"), make_delivery(tmp_path, 2, "20")]
    make_daily_build(spark, tmp_path).run(backlog[0])
    for marker in ("raw/leads/2/", "prepared/", "history/", "marts/", "finished/"):
        alerts: list[tuple] = []
        with interrupted_at_commit(f"/state/{marker}"), pytest.raises(SimulatedCrash):
            make_daily_build(spark, tmp_path, alerts).run(backlog[1])
        assert len(alerts) == 1
        assert get_published_premium(make_daily_build(spark, tmp_path)) == (
            20 if marker == "finished/" else 10
        )

    build = make_daily_build(spark, tmp_path)
    build.catch_up(backlog)
    files_before = set((tmp_path / "state").rglob("*"))
    build.catch_up(backlog)
    build.run(backlog[0])
    assert set((tmp_path / "state").rglob("*")) == files_before
    assert rows(build.history.read(), "premium", "valid_to") == [
        (10, backlog[1].arrived_at),
        (20, None),
    ]
    assert (
        get_published_premium(build) == 20
        and len(build.warehouse.releases.numbers()) == 2
    )
    assert run_log.row_count_audit(build).count() == 2 * 8


def test_held_and_superseded_deliveries_are_not_published(spark, tmp_path):
    superseded, current, held = (
        make_delivery(tmp_path, day, f"{day}0") for day in (1, 2, 3)
    )
    build = make_daily_build(spark, tmp_path)
    build.run(current)
    build.run(superseded)
    build.run(held, hold=True)
    assert get_published_premium(build) == 20
    assert rows(build.history.read(), "premium") == [(10,), (20,), (30,)]
    assert build.unused_marts(keep=0) == [build.outcome(superseded).marts_folder]
    build.run(held)
    assert rows(run_log.run_log(build), "delivery_id", "published") == [
        (1, False),
        (2, True),
        (3, True),
    ]


def test_rerunning_failed_deliveries_backfills_history(spark, tmp_path):
    late, missing = (
        Delivery(datetime(2025, 2, day), day, str(tmp_path / f"delivery-{day}"))
        for day in (2, 5)
    )
    backlog = [
        make_delivery(tmp_path, 1, "10"),
        late,
        make_delivery(tmp_path, 3, "10"),
        make_delivery(tmp_path, 4, "400"),
        missing,
    ]
    make_daily_build(spark, tmp_path).catch_up(backlog)
    make_delivery(tmp_path, 2, "20")
    make_delivery(tmp_path, 4, "40")

    build = make_daily_build(spark, tmp_path)
    assert build.rerun_stopped() == [missing]
    assert rows(run_log.attempt_log(build)) == [
        (1, 1, None, 1, 1, 1, 1, 10),
        (2, 1, "load", 1, 1, 1, 0, 10),
        (2, 2, None, 4, 1, 4, 1, 40),
        (3, 1, None, 3, 1, 1, 0, 10),
        (4, 1, "marts", 3, 1, 2, 1, 400),
        (4, 2, None, 4, 1, 2, 1, 40),
        (5, 1, "load", 3, 1, 2, 0, 400),
        (5, 2, "load", 3, 1, 2, 0, 400),
    ]
    assert rows(build.history.read(), "delivery_id", "premium") == [
        (1, 10),
        (2, 20),
        (3, 10),
        (4, 40),
    ]


def test_rule_referencing_downstream_table_or_query_fails_at_its_own_layer(
    spark, tmp_path
):
    rules = [
        Rule(
            1, "raw", "raw_conversions", "assertion", rule_args=("premium_exceptions",)
        ),
        Rule(
            2,
            "staging",
            "stage_conversions",
            "relationship",
            ("lead_id",),
            ("lead_attribution", "lead_id"),
        ),
    ]
    backlog = [
        make_delivery(tmp_path, *row)
        for row in [(1, "-1"), (2, "10", "7"), (3, "10", "seven"), (4, "10")]
    ]
    build = DailyBuild(
        spark,
        str(tmp_path / "state"),
        rules,
        retry=RetryPolicy(0),
        own_assertions=query_assertions(),
    )
    build.catch_up(backlog)
    assert [build.outcome(delivery).stopped_at for delivery in backlog] == [
        "raw",
        "staging",
        "staging",
        None,
    ]


def test_first_usable_delivery_sets_quality_baselines_for_later_runs(spark, tmp_path):
    non_negative_rule = replace(RULES[1], baseline_per_mille=1)
    rules = [RULES[0], non_negative_rule, replace(RULES[2], baseline_per_mille=1000)]
    backlog = [
        make_delivery(tmp_path, *row)
        for row in [(1, "1,5"), (2, "-1", "two"), (3, "-1"), (4, "400")]
    ]
    issues = KnownIssues(spark, str(tmp_path / "state"))
    expected = [
        (3, 2, 1, 1, 0, "warn"),
        (3, 3, 0, 0, 0, "pass"),
        (4, 2, 0, 1, 0, "pass"),
        (4, 3, 1, 0, 1, "error"),
    ]
    assert rows(issues.grade(reversed(backlog), rules)) == expected
    assert rows(issues.grade(backlog[3:], rules)) == expected

    build = DailyBuild(spark, str(tmp_path / "state"), rules, retry=RetryPolicy(0))
    assert [
        outcome.stopped_at for _, outcome in build.prepare_backlog(backlog[2:])
    ] == [None, "marts"]


def test_late_export_is_retried_with_backoff(spark, tmp_path, monkeypatch):
    complete = make_delivery(tmp_path, 1, "10")
    folder, delays = tmp_path / "late", []
    folder.mkdir()
    (folder / "leads.csv").write_text(Path(complete.folder, "leads.csv").read_text())

    def fake_sleep(seconds: float) -> None:
        delays.append(seconds)
        if len(delays) == 2:
            (folder / "conversions.csv").write_text(
                Path(complete.folder, "conversions.csv").read_text()
            )

    monkeypatch.setattr(steps, "sleep", fake_sleep)
    assert (
        make_daily_build(spark, tmp_path, retries=2)
        .run(Delivery(complete.arrived_at, 1, str(folder)))
        .stopped_at
        is None
    )
    assert delays == [60, 120]


def simulate_daily_runs(data_dir: str) -> tuple[list[tuple], list[tuple]]:
    """Compute the expected run log and contract history by running the reference SQL on each delivery in order."""
    with connect_duckdb(data_dir) as conn:
        for name in ("ingest_lead_exports", "ingest_conversion_exports"):
            conn.execute(f"create table all_{name} as {build_statement(name)}")
        loadable = conn.sql(build_statement("stream_delivery_loads")).aggregate(
            "delivery_id, bool_and(is_loadable) and count(distinct export_name) = 2"
        )
        loadable, log, published_stats, versions_by_contract = (
            dict(loadable.fetchall()),
            [],
            (None,) * 6,
            {},
        )
        for arrived_at, delivery_id in conn.sql(
            "select arrived_at, delivery_id from deliveries order by all"
        ).fetchall():
            for table, source in [
                ("raw_leads", "ingest_lead_exports"),
                ("raw_conversions", "ingest_conversion_exports"),
            ]:
                conn.execute(
                    f"create or replace view {table} as select * exclude (delivery_id), now()::timestamp as _loaded_at "
                    f"from all_{source} where delivery_id = {delivery_id}"
                )
            failed_layers = {
                row[1]
                for row in fetch_sql_rows(conn, "quality_report")
                if row[-1] == "error"
            }
            stopped_at = next(
                (
                    layer
                    for layer in ("raw", "staging", "marts")
                    if layer in failed_layers
                ),
                None,
            )
            stopped_at = stopped_at if loadable.get(delivery_id) else "load"
            for row in (
                fetch_sql_rows(conn, "distinct_contracts")
                if stopped_at in (None, "marts")
                else []
            ):
                versions = versions_by_contract.setdefault(row[0], [])
                if not versions or (versions[-1][3], versions[-1][5]) != (
                    row[3],
                    row[5],
                ):
                    for previous in versions[-1:]:
                        previous[7] = arrived_at
                    versions.append([*row, arrived_at, None, delivery_id])
            if stopped_at is None:
                row_counts = {
                    row[0]: row[1] for row in fetch_sql_rows(conn, "refresh_marts")
                }
                (kpis,) = (
                    conn.sql(build_statement("kpi_report"))
                    .select("conversions, active_premium")
                    .fetchall()
                )
                published_stats = (
                    delivery_id,
                    row_counts["lead_attribution"],
                    row_counts["customer_journeys"],
                    row_counts["customer_lifecycle"],
                    *kpis,
                )
            log.append((delivery_id, stopped_at, stopped_at is None, *published_stats))
    return log, [
        tuple(version)
        for versions in versions_by_contract.values()
        for version in versions
    ]


def test_sample_deliveries_match_simulation_with_and_without_restart(
    spark, sample_dir, tmp_path
):
    log, history = simulate_daily_runs(sample_dir)
    assert sum(published for _, _, published, *_ in log) >= 2
    assert_same_rows(deliveries.daily_build(spark, sample_dir).collect(), log)
    assert_same_rows(
        deliveries.daily_build_restart(spark, sample_dir, str(tmp_path)).collect(),
        history,
    )
    assert_same_rows(
        deliveries.daily_build(spark, sample_dir, str(tmp_path)).collect(), log
    )

    attempts = rows(deliveries.rerun_failed_deliveries(spark, sample_dir))
    assert {attempt[0]: attempt[2] for attempt in attempts} == {
        run[0]: run[1] for run in log
    }
    assert max(attempt[5] for attempt in attempts) == len(history)

    audit = deliveries.row_count_audit(spark, sample_dir, str(tmp_path)).filter(
        "dataset = 'lead_attribution'"
    )
    assert {(run[0], run[4]) for run in log if run[2]} <= set(
        rows(audit, "delivery_id", "row_count")
    )


def test_every_run_fails_at_load_without_input_files(spark, empty_dir):
    assert set(
        rows(
            deliveries.daily_build(spark, empty_dir), "stopped_at", "published", "leads"
        )
    ) == {("load", False, None)}
    assert deliveries.daily_build_restart(spark, empty_dir).isEmpty()
    assert deliveries.known_issue_baselines(spark, empty_dir).isEmpty()
    attempts = deliveries.rerun_failed_deliveries(spark, empty_dir).drop("delivery_id")
    assert set(rows(attempts)) == {
        (attempt, "load", None, None, 0, 0, 0) for attempt in (1, 2)
    }
