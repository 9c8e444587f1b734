"""Audit tables built from the metadata of daily runs. None of them reads a mart."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when

from touchline.functions.numbers import AMOUNT_TOTAL_TYPE, sum_amounts, total
from touchline.operators.reshape import with_literal_columns, union_tables
from touchline.plans.daily import DailyBuild
from touchline.plans.gate import ROW_COUNTS_SCHEMA
from touchline.plans.history import CURRENT, OPENED
from touchline.quality.report import REPORT_SCHEMA
from touchline.reports.deliveries import with_change_between_runs
from touchline.sources.tables import create_control_table
from touchline.sources.versions import Version, read_table_versions

_COUNT_COLUMNS = ("leads", "journeys", "customers", "conversions")


def run_log(build: DailyBuild) -> DataFrame:
    """Return one row per finished delivery: where its latest attempt stopped and the live mart totals afterwards."""
    rows = []
    for delivery in build.deliveries():
        if attempt := build.finished(delivery).latest():
            release_metadata = _get_release_notes_after(build, attempt)
            totals = release_metadata.get("totals", {})
            live_id = release_metadata.get("delivery_id")
            state = (
                build.outcome(delivery, attempt.number).stopped_at,
                live_id == delivery.delivery_id,
                live_id,
            )
            premium = Decimal(totals["active_premium"]) if totals else None
            rows.append(
                (
                    delivery.delivery_id,
                    *state,
                    *map(totals.get, _COUNT_COLUMNS),
                    premium,
                )
            )
    columns = [
        "delivery_id bigint, stopped_at string, published boolean, live_delivery_id bigint"
    ]
    columns += [
        *(f"{name} bigint" for name in _COUNT_COLUMNS),
        f"active_premium {AMOUNT_TOTAL_TYPE}",
    ]
    return create_control_table(build.spark, rows, ", ".join(columns))


def attempt_log(build: DailyBuild) -> DataFrame:
    """Return one row per finished attempt: where it stopped and the resulting live mart and contract history state."""
    rows = []
    for delivery in build.deliveries():
        for attempt in build.finished(delivery).all():
            release_metadata, last_merge = (
                _get_release_notes_after(build, attempt),
                attempt.notes["merge"],
            )
            stopped_at = build.outcome(delivery, attempt.number).stopped_at
            state = (
                stopped_at,
                release_metadata.get("delivery_id"),
                release_metadata.get("totals", {}).get("leads"),
            )
            partitions = (
                [(OPENED, merge.number) for merge in build.history.chain(last_merge)]
                if last_merge
                else []
            )
            rows += [
                (delivery.delivery_id, attempt.number, *state, *partition)
                for partition in [*partitions, (CURRENT, last_merge)]
            ]
    attempt_schema = "delivery_id bigint, attempt bigint, stopped_at string, live_delivery_id bigint, live_leads bigint"
    attempts = create_control_table(
        build.spark, rows, f"{attempt_schema}, part string, merge bigint"
    )

    merges = {merge.number: merge for merge in build.history.merges.all()}
    history_rows = union_tables(
        with_literal_columns(
            read_table_versions(
                build.spark, merges, partition, build.history.schema, "merge"
            ),
            part=partition,
        )
        for partition in (OPENED, CURRENT)
    )
    partition_totals = history_rows.groupBy(
        "part", "merge", col("delivery_id").alias("opened_by")
    ).agg(
        count_if(col("part") == OPENED).alias("versions"),
        F.sum(when(col("part") == CURRENT, col("premium"))).alias("premium"),
    )
    return (
        attempts.join(partition_totals, ["part", "merge"], "left")
        .groupBy(*attempts.drop("part", "merge").columns)
        .agg(
            total("versions").alias("history_versions"),
            total(expr("if(opened_by = delivery_id, versions, 0)")).alias(
                "own_versions"
            ),
            sum_amounts("premium").alias("open_premium"),
        )
    )


def rule_results(build: DailyBuild) -> DataFrame:
    """Return the rule results from each delivery's latest attempt, for the layers that attempt reached."""
    return _read_latest_attempts(build, "rule_results", REPORT_SCHEMA)


def row_count_audit(build: DailyBuild) -> DataFrame:
    """Return row counts per table and run, with the change since the previous run that built the table."""
    arrivals = [
        (delivery.delivery_id, delivery.arrived_at) for delivery in build.deliveries()
    ]
    runs = create_control_table(
        build.spark, arrivals, "delivery_id bigint, arrived_at timestamp_ntz"
    )
    counts = _read_latest_attempts(build, "row_counts", ROW_COUNTS_SCHEMA).join(
        runs, "delivery_id"
    )
    return with_change_between_runs(counts, "dataset", "row_count").drop("arrived_at")


def _read_latest_attempts(build: DailyBuild, table: str, schema: str) -> DataFrame:
    attempts = {
        delivery.delivery_id: latest
        for delivery in build.deliveries()
        if (latest := build.prepared(delivery).latest())
    }
    return read_table_versions(build.spark, attempts, table, schema, "delivery_id")


def _get_release_notes_after(build: DailyBuild, attempt: Version) -> dict:
    release_number = attempt.notes["release"]
    return build.warehouse.releases[release_number].notes if release_number else {}
