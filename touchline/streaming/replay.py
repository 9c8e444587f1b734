"""Backfill a streaming job by replaying stored rows in their original arrival order.

The job is restarted for each batch, so every batch also resumes from the checkpoint.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, lit, percentile_approx

from touchline.functions.ordering import range_conditions
from touchline.operators.reshape import union_tables
from touchline.plans.steps import run_concurrently
from touchline.schemas import LOADED_AT
from touchline.sources.files import HadoopFileSystem
from touchline.sources.landing import write_landing_files
from touchline.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 3


def replay_rows(
    job: StreamJob, tables: Mapping[str, DataFrame], waves: int = DEFAULT_NUM_BATCHES
) -> None:
    """Replay tables through a job in up to ``waves`` batches of roughly equal size.

    Rows with the same load timestamp stay in the same batch. Later batches are staged in hidden
    directories while the job processes earlier ones.
    """

    def stage_batch(batch_filter: Column) -> str:
        batch_id = uuid.uuid4().hex
        for name, df in tables.items():
            df.filter(batch_filter).write.parquet(f"{job.inbox}/{name}/_{batch_id}")
        return batch_id

    filters = _build_batch_filters(
        union_tables(df.select(LOADED_AT) for df in tables.values()), LOADED_AT, waves
    )
    for batch_id in run_concurrently(
        job.spark, [partial(stage_batch, batch_filter) for batch_filter in filters]
    ):
        for name in tables:
            HadoopFileSystem(job.spark, job.inbox).rename(
                f"{job.inbox}/{name}/_{batch_id}", f"{job.inbox}/{name}/{batch_id}"
            )
        job.catch_up()


def replay_deliveries(
    job: StreamJob, records_df: DataFrame, waves: int = DEFAULT_NUM_BATCHES
) -> None:
    """Replay an ``export_records`` table as files in the job's inbox, in batches of complete deliveries."""
    for batch_filter in _build_batch_filters(records_df, "delivery_id", waves):
        write_landing_files(records_df.filter(batch_filter), job.inbox)
        job.catch_up()


def _build_batch_filters(df: DataFrame, column: str, num_batches: int) -> list[Column]:
    quantiles = percentile_approx(
        column, [i / num_batches for i in range(num_batches)], accuracy=100
    )
    lower_bounds = (
        df.agg(array_distinct(quantiles).cast("array<string>")).first()[0] or []
    )
    return range_conditions(
        col(column),
        [lit(bound).cast(df.schema[column].dataType) for bound in lower_bounds[1:]],
    )
