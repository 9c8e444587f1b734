"""Streaming ingestion of CSV files from the landing zone."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, coalesce, col, expr, lit, when
from pyspark.sql.streaming import DataStreamWriter

from touchline.functions.dates import utc_now
from touchline.operators.skew import skew_safe_join
from touchline.plans.steps import run_concurrently
from touchline.schemas import EXPORT_COLUMNS, LOADED_AT, TABLE_SCHEMAS
from touchline.sources.batch_tables import AppendTable
from touchline.sources.csv_exports import get_record_error, with_fields
from touchline.sources.csv_records import (
    TEXT_OPTIONS,
    assemble_records,
    with_file_metadata,
)
from touchline.sources.landing import FILE_KEY, LANDING_SCHEMA
from touchline.sources.scratch import materialize
from touchline.streaming.job import StreamJob

_LOG_SCHEMA = (
    "delivery_id bigint, export_name string, file_id bigint, header_ok boolean, record_count bigint, "
    "malformed bigint, is_loadable boolean"
)


class DeliveryIngestionStream(StreamJob):
    """Appends records from valid files to string-typed raw tables and logs every file, with exactly-once semantics.

    Files must arrive atomically under ``<inbox>/delivery_id=<id>/export_name=<leads or conversions>/file_id=<id>/``.
    """

    def writer(self) -> DataStreamWriter:
        lines_df = (
            self.spark.readStream.schema(LANDING_SCHEMA)
            .options(**TEXT_OPTIONS)
            .text(self.watched())
        )
        return self.each_batch(with_file_metadata(lines_df), self._load)

    def result(self) -> DataFrame:
        """Return the load log with each file's header validity, record count and malformed record count."""
        return self._log.read()

    def raw_table(self, export_name: str) -> DataFrame:
        """Return the ``leads`` or ``conversions`` records from valid files, with delivery ID and load timestamp."""
        return self._raw(export_name).read()

    def _load(self, batch_id: int, lines_df: DataFrame) -> None:
        records_df = materialize(
            assemble_records(lines_df)
            .withColumn("is_sound", _is_valid_record())
            .drop("file")
        )
        file_stats_df = records_df.groupBy(*FILE_KEY).agg(
            expr("bool_and(is_sound) FILTER (WHERE is_header) AS header_ok"),
            expr("count_if(NOT is_header) AS record_count"),
            expr("count_if(NOT is_header AND NOT is_sound) AS malformed"),
            bool_and("is_sound").alias("is_loadable"),
        )
        file_stats_df = materialize(file_stats_df)
        loadable_df = skew_safe_join(
            records_df.filter("NOT is_header"),
            file_stats_df.filter("is_loadable"),
            FILE_KEY,
            "semi",
        )
        list(
            run_concurrently(
                self.spark,
                [
                    partial(self._append, export_name, loadable_df, batch_id)
                    for export_name in EXPORT_COLUMNS
                ],
            )
        )
        # Write the log last so that every file logged as loadable is already in the raw tables.
        self._log.append(batch_id, file_stats_df)

    def _append(self, export_name: str, records_df: DataFrame, batch_id: int) -> None:
        columns = EXPORT_COLUMNS[export_name]
        parsed_df = with_fields(
            records_df.filter(col("export_name") == export_name), columns
        )
        self._raw(export_name).append(
            batch_id,
            parsed_df.select("delivery_id", *columns, utc_now().alias(LOADED_AT)),
        )

    def _raw(self, export_name: str) -> AppendTable:
        table_name = f"raw_{export_name}"
        return AppendTable(
            self.spark,
            f"{self.root}/{table_name}",
            f"delivery_id bigint, {TABLE_SCHEMAS[table_name]}",
        )

    @property
    def _log(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.root}/load_log", _LOG_SCHEMA)


def _is_valid_record() -> Column:
    """Check whether a record matches its export's expected format. Records from unknown exports are invalid."""
    export_name = col("export_name")
    validity_checks = (
        when(export_name == name, get_record_error(columns).isNull())
        for name, columns in EXPORT_COLUMNS.items()
    )
    return coalesce(*validity_checks, lit(False))
