"""Streaming jobs backfilled from the stored tables in multiple batches, with a restart between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.session import get_session_settings
from touchline.sources.scratch import create_job_output_dir
from touchline.sources.tables import read_table
from touchline.streaming.contracts import (
    ContractHistoryStream,
    ContractLinkStream,
    ConversionStagingStream,
)
from touchline.streaming.deliveries import DeliveryIngestionStream
from touchline.streaming.job import StreamJob
from touchline.streaming.leads import (
    LeadSessionStream,
    LeadMergeStream,
    MonthlyVolumeStream,
)
from touchline.streaming.replay import replay_deliveries, replay_rows


def stream_delivery_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each CSV file once as it arrives in the landing directory and return the load log."""
    job = _create_job(spark, DeliveryIngestionStream)
    replay_deliveries(job, read_table(spark, data_dir, "export_records"))
    return job.result()


def stream_stage_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate incoming contract rows."""
    return _backfill(spark, data_dir, ConversionStagingStream, "raw_conversions")


def stream_merge_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge conflicting duplicates into one consensus row per lead as they arrive."""
    return _backfill(spark, data_dir, LeadMergeStream, "raw_leads")


def stream_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running lead counts per month and channel, and track late arrivals."""
    return _backfill(spark, data_dir, MonthlyVolumeStream, "raw_leads")


def stream_lead_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize incoming leads per person."""
    return _backfill(spark, data_dir, LeadSessionStream, "raw_leads")


def stream_contract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join incoming contracts to the leads they reference, regardless of arrival order."""
    return _backfill(
        spark, data_dir, ContractLinkStream, "raw_leads", "raw_conversions"
    )


def stream_contract_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the SCD Type 2 contract history as full exports arrive."""
    return _backfill(spark, data_dir, ContractHistoryStream, "conversion_exports")


def _backfill(
    spark: SparkSession, data_dir: str, kind: type[StreamJob], *tables: str
) -> DataFrame:
    job = _create_job(spark, kind)
    replay_rows(job, {name: read_table(spark, data_dir, name) for name in tables})
    return job.result()


def _create_job(spark: SparkSession, kind: type[StreamJob]) -> StreamJob:
    job_dir = create_job_output_dir(spark, "stream")
    return kind(spark, f"{job_dir}/inbox", job_dir, get_session_settings(spark))
