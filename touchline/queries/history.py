"""Contract history queries, built from the successive full snapshots in ``conversion_exports``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import history
from touchline.plans.history import ContractHistory
from touchline.plans.layers import Layers
from touchline.plans.refresh import refresh_marts
from touchline.plans.warehouse import Warehouse
from touchline.reports import book
from touchline.session import get_session_settings
from touchline.sources.scratch import create_job_output_dir
from touchline.sources.tables import read_table

CANCELLATIONS_SQL = """
WITH versions AS (
    SELECT
        *,
        lag(status) OVER in_time AS previous_status,
        lag(premium) OVER in_time AS previous_premium,
        lead(if(status <=> 'cancelled', NULL, valid_from)) IGNORE NULLS OVER in_time AS ended_at
    FROM contract_history
    WINDOW in_time AS (PARTITION BY conversion_id ORDER BY valid_from)
),
cancelled_now AS (SELECT DISTINCT conversion_id FROM stage_conversions WHERE status = 'cancelled'),
copies AS (SELECT lead_id, count(lead_id) AS lead_copies FROM stage_leads GROUP BY lead_id)
SELECT
    v.conversion_id,
    v.valid_from AS cancelled_at,
    v.previous_status,
    v.previous_premium,
    v.ended_at,
    n.conversion_id IS NOT NULL AS still_cancelled,
    coalesce(c.lead_copies, 0) AS lead_copies,
    m.source AS channel
FROM versions v
LEFT JOIN cancelled_now n ON n.conversion_id = v.conversion_id
LEFT JOIN lead_attribution m ON m.conversion_id = v.conversion_id AND m.is_last_touch
LEFT JOIN copies c ON c.lead_id <=> v.lead_id
WHERE v.status = 'cancelled' AND NOT v.previous_status <=> 'cancelled'
"""


def contract_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each new export into the stored SCD Type 2 history of status and premium, and return that history."""
    history_table = ContractHistory(
        spark, output_dir or create_job_output_dir(spark, "history")
    )
    history_table.merge_each_export(_load_contract_states(spark, data_dir))
    return history_table.read()


def query_staging_and_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sql: str = CANCELLATIONS_SQL,
) -> DataFrame:
    """Run read-only SQL against the raw, staging, history and mart tables. The default query lists all cancellations.

    Tables are built only if they do not already exist in ``output_dir``.
    """
    warehouse = Warehouse(
        spark, output_dir or create_job_output_dir(spark, "warehouse")
    )
    if warehouse.releases.latest() is None or "stage_leads" not in warehouse.tables():
        contract_history(spark, data_dir, warehouse.history_root)
        refresh_marts(Layers.read(spark, data_dir), warehouse, keep_raw=True)
    return warehouse.query(sql)


def contract_export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed of new, changed, missing and reappearing contracts between consecutive exports."""
    return history.contract_export_changes(
        _load_contract_states(spark, data_dir), _load_export_calendar(spark, data_dir)
    )


def active_book_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily snapshot of the book of business, from the first export to the last."""
    return book.active_book_as_of(
        history.contract_history(_load_contract_states(spark, data_dir)),
        _load_export_calendar(spark, data_dir),
    )


def cancellations_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancellations, time to cancellation and lost premium by channel."""
    contract_versions = history.contract_history(_load_contract_states(spark, data_dir))
    return book.cancellations_by_channel(
        contract_versions, Layers.read(spark, data_dir).mart
    )


def _load_contract_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.contract_states(
        read_table(spark, data_dir, "conversion_exports"), get_session_settings(spark)
    )


def _load_export_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.export_calendar(read_table(spark, data_dir, "conversion_exports"))
