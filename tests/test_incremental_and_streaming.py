"""Tests that incrementally maintained tables match a full recomputation over all rows ingested so far."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    interrupted_at_commit,
    make_lead,
    rows,
    fetch_sql_rows,
)
from touchline.functions.dates import utc_literal
from touchline.queries.marts import BATCH_STARTS, incremental_attribution_refresh
from touchline.schemas import LOADED_AT
from touchline.sources.tables import read_table
from touchline.streaming.contracts import (
    ContractHistoryStream,
    ContractLinkStream,
    ConversionStagingStream,
)
from touchline.streaming.deliveries import DeliveryIngestionStream
from touchline.streaming.leads import (
    LeadSessionStream,
    LeadMergeStream,
    MonthlyVolumeStream,
)
from touchline.streaming.replay import replay_deliveries

RAW_TABLES = ("raw_leads", "raw_conversions")


def rebuild_marts(data_dir: str, batch_ends: list[datetime]) -> list[list[tuple]]:
    """Fully rebuild the mart at each batch cutoff, tagging each row with the batch in which it last changed."""
    changed_in_batch: dict[tuple, int] = {}
    marts = []
    with connect_duckdb(data_dir) as conn:
        for table in RAW_TABLES:
            conn.execute(f"create table all_{table} as from {table}")
        for batch, end in enumerate(batch_ends, start=1):
            for table in RAW_TABLES:
                conn.execute(
                    f"create or replace view {table} as from all_{table} where _loaded_at < '{end}'"
                )
            changed_in_batch = {
                row: changed_in_batch.get(row, batch)
                for row in fetch_sql_rows(conn, "lead_attribution")
            }
            marts.append(
                [(*row, first_batch) for row, first_batch in changed_in_batch.items()]
            )
    return marts


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_incremental_refresh_matches_full_rebuild(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = rebuild_marts(data_dir, [*BATCH_STARTS, datetime.max])[-1]
    assert_same_rows(
        incremental_attribution_refresh(spark, data_dir).collect(), expected
    )


@pytest.mark.parametrize(
    ("kind", "inputs", "defined_as"),
    [
        (ConversionStagingStream, ["raw_conversions"], "stream_stage_conversions"),
        (LeadMergeStream, ["raw_leads"], "stream_merge_leads"),
        (MonthlyVolumeStream, ["raw_leads"], "stream_monthly_volume"),
        (LeadSessionStream, ["raw_leads"], "stream_lead_sessions"),
        (ContractLinkStream, RAW_TABLES, "stream_contract_links"),
        (ContractHistoryStream, ["conversion_exports"], "stream_contract_history"),
    ],
)
def test_stream_recovers_from_failed_and_replayed_batches(
    spark, awkward_dir, tmp_path, kind, inputs, defined_as
):
    def make_job():
        return kind(spark, str(tmp_path / "inbox"), str(tmp_path / "state"))

    load_times = sorted(set(rows(read_table(spark, awkward_dir, inputs[0]), LOADED_AT)))

    def write_input_batch(batch_load_times: list[tuple]) -> None:
        for name in inputs:
            batch_df = read_table(spark, awkward_dir, name).filter(
                col(LOADED_AT).isin([utc_literal(t) for (t,) in batch_load_times])
            )
            batch_df.write.mode("append").parquet(str(tmp_path / "inbox" / name))

    make_job().catch_up()
    write_input_batch(load_times[:1])
    make_job().catch_up()
    write_input_batch(load_times[1:2])
    with interrupted_at_commit("state/table/"), pytest.raises(StreamingQueryException):
        make_job().catch_up()
    make_job().catch_up()

    # Simulate a crash after the batch was committed to the table but before the checkpoint recorded it.
    commits_dir = tmp_path / "state" / "checkpoint" / "commits"
    for name in ("1", ".1.crc", "1.crc"):
        (commits_dir / name).unlink(missing_ok=True)
    write_input_batch(load_times[2:])
    make_job().catch_up()
    with connect_duckdb(awkward_dir) as conn:
        assert_same_rows(
            make_job().result().collect(), fetch_sql_rows(conn, defined_as)
        )


def test_contract_history_stream_handles_out_of_order_exports(
    spark, awkward_dir, tmp_path
):
    job = ContractHistoryStream(spark, str(tmp_path / "inbox"), str(tmp_path / "state"))
    for batch_filter in ("day(_loaded_at) != 3", "day(_loaded_at) = 3"):
        exports = read_table(spark, awkward_dir, "conversion_exports").filter(
            batch_filter
        )
        exports.write.mode("append").parquet(
            str(tmp_path / "inbox" / "conversion_exports")
        )
        job.catch_up()
    with connect_duckdb(awkward_dir) as conn:
        assert_same_rows(
            job.result().collect(), fetch_sql_rows(conn, "contract_history")
        )


def test_only_loadable_files_are_ingested_exactly_once(spark, awkward_dir, tmp_path):
    job = DeliveryIngestionStream(
        spark, str(tmp_path / "landing"), str(tmp_path / "state")
    )
    records = read_table(spark, awkward_dir, "export_records")
    with interrupted_at_commit("state/load_log/"), pytest.raises(
        StreamingQueryException
    ):
        replay_deliveries(job, records.filter("file_id >= 50"), waves=1)
    replay_deliveries(job, records.filter("file_id < 50"), waves=1)

    with connect_duckdb(awkward_dir) as conn:
        assert_same_rows(
            job.result().collect(), fetch_sql_rows(conn, "stream_delivery_loads")
        )
        validated = fetch_sql_rows(conn, "validated_records")
    invalid_file_ids = {record[0] for record in validated if not record[-1]}
    for export in ("leads", "conversions"):
        expected = [
            (delivery_id, *fields)
            for file_id, _, delivery_id, name, _, is_header, _, fields, _ in validated
            if name == export and not is_header and file_id not in invalid_file_ids
        ]
        assert_same_rows(job.raw_table(export).drop(LOADED_AT).collect(), expected)


def test_unknown_export_file_is_logged_as_not_loadable(spark, tmp_path):
    folder = tmp_path / "landing" / "delivery_id=1" / "export_name=claims" / "file_id=2"
    folder.mkdir(parents=True)
    (folder / "claims.csv").write_text("claim_id\n1\n")
    job = DeliveryIngestionStream(
        spark, str(tmp_path / "landing"), str(tmp_path / "state")
    )
    job.catch_up()
    assert rows(job.result()) == [(1, "claims", 2, False, 1, 1, False)]
