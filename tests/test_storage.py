from __future__ import annotations

import random
import tempfile
from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest

from tests.support import (
    SimulatedCrash,
    make_contract,
    interrupted_at_commit,
    build_layers,
    make_lead,
    rows,
)
from touchline.functions.dates import utc_literal
from touchline.operators.history import contract_states, snapshot_scd2
from touchline.plans.history import ContractHistory
from touchline.plans.refresh import publish_if_valid, refresh_marts, write_marts
from touchline.plans.steps import run_concurrently
from touchline.plans.warehouse import Warehouse
from touchline.quality.standard import standard_rules
from touchline.schemas import MART_SCHEMAS, RAW_CONVERSIONS_SCHEMA
from touchline.sources.files import HadoopFileSystem
from touchline.sources.scratch import (
    materialize,
    scratch_scope,
    get_shared_scratch_root,
)
from touchline.sources.tables import create_control_table

PAIRS_SCHEMA = "key int, value int"
DAYS = [datetime(2024, 3, day, 2, 30) for day in (9, 10, 11)]


def test_scratch_tables_are_written_under_shared_root(spark):
    assert all(
        get_shared_scratch_root(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, [lambda: materialize(spark.range(3))])
        scoped_files = scoped_df.inputFiles()
    assert not any(HadoopFileSystem(spark, path).exists(path) for path in scoped_files)
    assert outer_df.count() == 3


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_defaults_to_temporary_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: dirs[-1],
        setCheckpointDir=dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert (
        get_shared_scratch_root(session)
        == get_shared_scratch_root(session)
        == str(*tmp_path.iterdir())
    )


def test_scd2_snapshot_adds_versions_only_for_tracked_changes(spark):
    exports = [
        [(1, "a", "x"), (2, "a", "x"), (3, None, "x"), (4, "a", "x")],
        [(1, None, "x"), (2, "a", "untracked"), (3, None, "x"), (5, "a", "x")],
        [(1, "a", "x")],
    ]
    history_df = None
    for day, export in [*zip(DAYS, exports, strict=True), (DAYS[2], exports[2])]:
        current_df = create_control_table(
            spark, export, "id int, state string, note string"
        )
        history_df = snapshot_scd2(
            history_df,
            current_df.withColumn("valid_from", utc_literal(day)),
            "id",
            ["state"],
        )
    assert rows(history_df, "id", "valid_from", "valid_to", "state", "note") == [
        (1, DAYS[0], DAYS[1], "a", "x"),
        (1, DAYS[1], DAYS[2], None, "x"),
        (1, DAYS[2], None, "a", "x"),
        (2, DAYS[0], None, "a", "x"),
        (3, DAYS[0], None, None, "x"),
        (4, DAYS[0], None, "a", "x"),
        (5, DAYS[1], None, "a", "x"),
    ]


def test_history_merge_is_atomic_and_idempotent(spark, tmp_path):
    exports = [
        make_contract(1, 1, premium=premium, at=day)
        for premium, day in zip(["1", "1,00", "2"], DAYS, strict=True)
    ]

    def merge_exports(num_exports: int) -> None:
        states_df = contract_states(
            create_control_table(spark, exports[:num_exports], RAW_CONVERSIONS_SCHEMA)
        )
        ContractHistory(spark, str(tmp_path)).merge_each_export(states_df)

    merge_exports(2)
    with interrupted_at_commit(".json"), pytest.raises(SimulatedCrash):
        merge_exports(3)
    assert rows(
        ContractHistory(spark, str(tmp_path)).read(), "premium", "valid_to"
    ) == [(Decimal(1), None)]
    merge_exports(3)
    merge_exports(3)
    expected = [(Decimal(1), DAYS[0], DAYS[2]), (Decimal(2), DAYS[2], None)]
    assert (
        rows(
            ContractHistory(spark, str(tmp_path)).read(),
            "premium",
            "valid_from",
            "valid_to",
        )
        == expected
    )


def test_late_arriving_export_is_merged_in_order_or_rejected(spark, tmp_path):
    exports = [
        make_contract(1, 1, premium=premium, at=day)
        for premium, day in zip("121", DAYS, strict=True)
    ]
    history = ContractHistory(spark, str(tmp_path))

    def merge_exports(*indices: int) -> None:
        history.merge_each_export(
            contract_states(
                create_control_table(
                    spark, [exports[i] for i in indices], RAW_CONVERSIONS_SCHEMA
                )
            )
        )

    merge_exports(0, 2)
    with pytest.raises(LookupError, match="is late"):
        merge_exports(1)
    assert rows(history.read(), "valid_from", "valid_to") == [(DAYS[0], None)]
    merge_exports(1, 2)
    expected = [(DAYS[0], DAYS[1], 1), (DAYS[1], DAYS[2], 2), (DAYS[2], None, 1)]
    assert rows(history.read(), "valid_from", "valid_to", "premium") == expected


def test_marts_match_declared_schemas(spark, tmp_path):
    marts = write_marts(
        build_layers(spark, [make_lead(1)], [make_contract(9, 1)]), str(tmp_path)
    )
    assert {
        name: ", ".join(map(" ".join, mart_df.dtypes))
        for name, mart_df in marts.items()
    } == MART_SCHEMAS


def test_quality_error_blocks_publish_and_keeps_previous_marts(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    rules = standard_rules()
    with pytest.raises(LookupError):
        warehouse.marts()

    published, report_df = publish_if_valid(
        build_layers(spark, [make_lead(1, region="Bayern")], [make_contract(9, 1)]),
        rules,
        warehouse,
    )
    assert published and rows(
        report_df.filter("verdict != 'pass'"), "rule_kind", "verdict"
    ) == [("accepted_values", "warn")]

    published, report_df = publish_if_valid(
        build_layers(spark, [make_lead(2)], [make_contract(8, 2), make_contract(7, 2)]),
        rules,
        warehouse,
    )
    assert not published and set(
        rows(report_df.filter("verdict = 'error'"), "rule_kind")
    ) == {("unique",)}
    assert rows(warehouse.query("SELECT lead_id FROM lead_attribution;")) == [(1,)]


def test_warehouse_allows_reads_and_rejects_writes(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    refresh_marts(build_layers(spark, [make_lead(1)]), warehouse)
    refresh_marts(build_layers(spark, [make_lead(2), make_lead(3)]), warehouse)
    assert spark.table("stage_leads").count() == 2

    target_dir = tmp_path / "leak"
    for statement in [
        "DROP VIEW lead_attribution",
        "INSERT INTO lead_attribution SELECT * FROM lead_attribution",
        f"WITH t AS (SELECT 1 AS x) INSERT OVERWRITE DIRECTORY '{target_dir}' USING parquet SELECT * FROM t",
        f"FROM lead_attribution INSERT OVERWRITE DIRECTORY '{target_dir}' USING parquet SELECT lead_id",
        "SELECT 1); DROP VIEW lead_attribution; (SELECT 1",
        "SET spark.sql.ansi.enabled = false",
        "DESCRIBE lead_attribution; DROP VIEW lead_attribution",
        "EXPLAIN EXECUTE IMMEDIATE 'DROP VIEW lead_attribution'",
    ]:
        with pytest.raises(ValueError, match="read-only"):
            warehouse.query(statement)
    assert not target_dir.exists()
    query = "WITH ids AS (SELECT lead_id FROM lead_attribution) SELECT * FROM ids ORDER BY 1 DESC -- insert into"
    assert [row.lead_id for row in warehouse.query(query).collect()] == [3, 2]
    assert rows(warehouse.query("SELECT 1; -- note")) == [(1,)] and rows(
        warehouse.query("SELECT ';--'")
    ) == [(";--",)]
    assert (
        warehouse.query("/* columns */ describe lead_attribution;").first().col_name
        == "lead_id"
    )
    assert (
        "Physical Plan"
        in warehouse.query("EXPLAIN FORMATTED SELECT * FROM contract_history")
        .first()
        .plan
    )
