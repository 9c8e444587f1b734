"""Queries and jobs for the staging tables and marts."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.functions.dates import utc_literal
from touchline.functions.ordering import range_conditions
from touchline.operators import customers, identity, journeys, linking
from touchline.plans import refresh
from touchline.plans.editions import CohortEditions
from touchline.plans.incremental import IncrementalAttribution
from touchline.plans.layers import Layers
from touchline.plans.review import review_change
from touchline.plans.warehouse import Warehouse
from touchline.reports import restatements
from touchline.reports.kpis import reconcile_layer_counts
from touchline.schemas import LOADED_AT
from touchline.settings import Settings
from touchline.sources.scratch import create_job_output_dir

# Load timestamps at which the second and third batches of the incremental refresh start.
BATCH_STARTS = (datetime(2025, 9, 1), datetime(2025, 10, 1))

REGIONAL_PERFORMANCE_SQL = """
SELECT
    m.region,
    m.vertical,
    count(*) AS leads,
    count_if(m.is_last_touch) AS conversions,
    cast(coalesce(sum(if(m.is_last_touch AND m.contract_status = 'active', m.premium, NULL)), 0) AS decimal(38, 2))
        AS active_premium,
    count(DISTINCT c.customer_email) AS returning_customers
FROM lead_attribution m
LEFT JOIN customer_lifecycle c ON c.customer_email = m.email AND c.returned_after_contract
GROUP BY m.region, m.vertical
"""


def stage_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned and typed leads, including duplicates."""
    return Layers.read(spark, data_dir).staged_leads


def stage_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned and typed contracts, with duplicate export rows removed."""
    return Layers.read(spark, data_dir).staged_conversions


def merge_lead_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one row per lead, keeping the values that its duplicates agree on."""
    return Layers.read(spark, data_dir).leads


def link_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per contract, with its link status and the vertical of the lead it references."""
    return Layers.read(spark, data_dir).linked_contracts


def orphan_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contracts that are not attributed to a channel because they reference no known lead."""
    return linking.orphan_contracts(Layers.read(spark, data_dir).linked_contracts)


def lead_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lead mart: every lead with its attributed contract and its first-touch and last-touch flags."""
    return Layers.read(spark, data_dir).mart


def monthly_cohort_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly mart: conversion metrics and active premium per vertical, channel and lead month."""
    return Layers.read(spark, data_dir).monthly


def journey_touchpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every lead with its journey and its position within that journey."""
    layers = Layers.read(spark, data_dir)
    return journeys.journey_touchpoints(layers.stored_mart, layers.window_days)


def days_since_previous_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days since the previous touch for every unconverted lead, to help choose the journey gap threshold."""
    return journeys.days_since_previous_touch(Layers.read(spark, data_dir).stored_mart)


def customer_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the journey mart: each journey's channel path, outcome and maturity."""
    return Layers.read(spark, data_dir).journeys


def customer_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer mart: leads, contracts, premium, acquisition channel and re-engagement per email address."""
    return Layers.read(spark, data_dir).customers


def contracts_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each contract holder's contracts, active premium, and first contract date and vertical."""
    return customers.contracts_per_customer(
        Layers.read(spark, data_dir).linked_contracts
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every email address to a cluster of addresses that may belong to the same person."""
    layers = Layers.read(spark, data_dir)
    return identity.customer_identity_clusters(
        layers.staged_leads, layers.cleaned_conversions
    )


def refresh_marts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Rebuild and publish all marts, and reconcile lead and contract totals across layers."""
    warehouse = Warehouse(
        spark, output_dir or create_job_output_dir(spark, "warehouse")
    )
    return reconcile_layer_counts(
        refresh.refresh_marts(Layers.read(spark, data_dir, settings), warehouse)
    )


def query_published_marts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sql: str = REGIONAL_PERFORMANCE_SQL,
) -> DataFrame:
    """Run read-only SQL against the marts in ``output_dir``, building them only if none are published yet."""
    warehouse = Warehouse(
        spark, output_dir or create_job_output_dir(spark, "warehouse")
    )
    if warehouse.releases.latest() is None:
        refresh.refresh_marts(Layers.read(spark, data_dir), warehouse)
    return warehouse.query(sql)


def review_model_change(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    changed: Settings | None = None,
) -> DataFrame:
    """Measure how each published mart would change under different settings, by default a 28-day window."""
    root = output_dir or create_job_output_dir(spark, "warehouse")
    layers = Layers.read(spark, data_dir)
    warehouse = Warehouse(spark, root)
    if warehouse.releases.latest() is None:
        refresh.refresh_marts(layers, warehouse)
    settings = changed or replace(layers.settings, window_days=28)
    return review_change(
        replace(layers, settings=settings), warehouse, f"{root}/candidates"
    )


def cohort_restatements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill month-end snapshots of the monthly mart, and report how late-arriving rows restated its cohorts."""
    snapshots = CohortEditions(
        spark, output_dir or create_job_output_dir(spark, "editions")
    )
    snapshot_dates = snapshots.backfill(Layers.read(spark, data_dir))
    return restatements.cohort_restatements(
        snapshots.read(snapshot_dates), snapshot_dates
    )


def incremental_attribution_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the lead mart incrementally by load time, and return each row with the batch that last changed it."""
    layers = Layers.read(spark, data_dir)
    mart = IncrementalAttribution(
        spark,
        output_dir or create_job_output_dir(spark, "incremental"),
        layers.settings,
    )
    for batch_id, batch_filter in enumerate(
        range_conditions(col(LOADED_AT), map(utc_literal, BATCH_STARTS)), start=1
    ):
        mart.apply(
            batch_id,
            layers.raw_leads.filter(batch_filter),
            layers.raw_conversions.filter(batch_filter),
        )
    return mart.read()
