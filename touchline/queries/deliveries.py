"""Jobs that process the delivered CSV files: ingestion, auditing and the daily build."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.operators.reshape import with_literal_columns, union_tables
from touchline.plans import run_log
from touchline.plans.baselines import KnownIssues
from touchline.plans.daily import DailyBuild
from touchline.plans.delivery_profiles import DeliveryProfiles
from touchline.plans.drill import run_restart_drill
from touchline.plans.ingest import RawLayer
from touchline.plans.steps import RetryPolicy, run_concurrently
from touchline.quality.rules import read_rules
from touchline.queries.assertions import query_assertions
from touchline.reports import deliveries
from touchline.schemas import EXPORT_COLUMNS, LOADED_AT
from touchline.session import get_session_settings
from touchline.sources.batch_tables import KeyedTable
from touchline.sources.landing import (
    Delivery,
    extract_file_id,
    write_landing_files,
    read_deliveries,
)
from touchline.sources.scratch import create_job_output_dir
from touchline.sources.tables import read_table

# Files restored from a table are already complete, so there is no need to wait for late arrivals.
NO_WAIT = RetryPolicy(wait_seconds=0)


def ingest_lead_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the lead files of every delivery, unchanged, into a raw table of string columns."""
    return _ingest(spark, data_dir, "leads", output_dir).read("leads").drop(LOADED_AT)


def ingest_conversion_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the contract files of every delivery, unchanged, into a raw table of string columns."""
    return (
        _ingest(spark, data_dir, "conversions", output_dir)
        .read("conversions")
        .drop(LOADED_AT)
    )


def rejected_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all deliveries and return the headers and records that caused exports to be rejected."""
    rejections = (
        with_literal_columns(
            _ingest(spark, data_dir, export, output_dir).rejections(export),
            export_name=export,
        )
        for export in EXPORT_COLUMNS
    )
    return union_tables(rejections).select(
        "delivery_id",
        "export_name",
        extract_file_id("file").alias("file_id"),
        "problem",
        "record",
    )


def delivery_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the size and timeliness of every delivered export into an audit table, and return that table."""
    audit_table = KeyedTable(
        spark,
        output_dir or create_job_output_dir(spark, "delivery-audit"),
        ["delivery_id", "export_name"],
    )
    export_metrics = deliveries.delivery_audit(
        *(
            read_table(spark, data_dir, name)
            for name in ("export_records", "deliveries")
        )
    )
    audit_table.upsert(audit_table.batches.next_number(), export_metrics)
    return audit_table.read()


def daily_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retry: RetryPolicy = NO_WAIT,
) -> DataFrame:
    """Process every delivery from CSV files to published marts, and return the published state after each run."""
    return run_log.run_log(_run_all_deliveries(spark, data_dir, output_dir, retry))


def row_count_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process every delivery and return each table's row count and delta per run, to help detect sudden drops."""
    return run_log.row_count_audit(
        _run_all_deliveries(spark, data_dir, output_dir, NO_WAIT)
    )


def daily_build_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a crash and restart of the daily build. Return the contract history, which must be unaffected.

    The second run that passes its checks is interrupted after updating the history but before publishing. A
    new job then resumes from persisted state alone, and a third job is a no-op.
    """
    root = output_dir or create_job_output_dir(spark, "daily")
    build_factory = partial(_create_daily_build, spark, data_dir, root, NO_WAIT)
    history = run_restart_drill(
        build_factory, _land_deliveries(spark, data_dir, root)
    ).history.read()
    return history.selectExpr("* EXCEPT (delivery_id)", "delivery_id")


def rerun_failed_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process every delivery on schedule, then rerun the failed ones once the late files have landed.

    Return the state of the published marts and the contract history after every attempt.
    """
    root = output_dir or create_job_output_dir(spark, "daily")
    build = _create_daily_build(spark, data_dir, root, NO_WAIT)
    calendar = read_table(spark, data_dir, "deliveries")
    records = read_table(spark, data_dir, "export_records")
    late_deliveries = calendar.filter(deliveries.is_late())

    landing_dir = _land_records(
        records.join(late_deliveries, "delivery_id", "anti"), root
    )
    build.catch_up(read_deliveries(calendar, landing_dir))
    write_landing_files(
        records.join(late_deliveries, "delivery_id", "semi"), landing_dir
    )
    build.rerun_stopped()
    return run_log.attempt_log(build)


def known_issue_baselines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate every delivery, using each known issue's failure count in the first delivery as its baseline."""
    root = output_dir or create_job_output_dir(spark, "baselines")
    rules = read_rules(read_table(spark, data_dir, "quality_rules"))
    issues = KnownIssues(spark, root, get_session_settings(spark))
    return issues.grade(
        _land_deliveries(spark, data_dir, root), rules, query_assertions()
    )


def profile_delivered_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile every delivery directly from its CSV files, and flag formats not seen in earlier deliveries."""
    root = output_dir or create_job_output_dir(spark, "delivery-profiles")
    profiles = DeliveryProfiles(spark, f"{root}/profiles")
    landed_deliveries = _land_deliveries(spark, data_dir, root)
    list(
        run_concurrently(
            spark,
            [partial(profiles.profile, delivery) for delivery in landed_deliveries],
        )
    )
    return profiles.shapes(landed_deliveries)


def _ingest(
    spark: SparkSession, data_dir: str, export: str, output_dir: str | None
) -> RawLayer:
    root = output_dir or create_job_output_dir(spark, "ingest")
    raw_layer = RawLayer(spark, f"{root}/raw")
    records = read_table(spark, data_dir, "export_records").filter(
        col("export_name") == export
    )
    raw_layer.load_landed(export, _land_records(records, root))
    return raw_layer


def _run_all_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None, retry: RetryPolicy
) -> DailyBuild:
    root = output_dir or create_job_output_dir(spark, "daily")
    build = _create_daily_build(spark, data_dir, root, retry)
    build.catch_up(_land_deliveries(spark, data_dir, root))
    return build


def _create_daily_build(
    spark: SparkSession, data_dir: str, root: str, retry: RetryPolicy
) -> DailyBuild:
    rules = read_rules(read_table(spark, data_dir, "quality_rules"))
    return DailyBuild(
        spark,
        root,
        rules,
        get_session_settings(spark),
        retry,
        own_assertions=query_assertions(),
    )


def _land_deliveries(spark: SparkSession, data_dir: str, root: str) -> list[Delivery]:
    landing_dir = _land_records(read_table(spark, data_dir, "export_records"), root)
    return read_deliveries(read_table(spark, data_dir, "deliveries"), landing_dir)


def _land_records(records: DataFrame, root: str) -> str:
    """Write the records to a new landing directory, so reruns cannot duplicate files, and return its path."""
    landing_dir = f"{root}/landing/{uuid.uuid4().hex}"
    write_landing_files(records, landing_dir)
    return landing_dir
