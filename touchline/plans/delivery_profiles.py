"""Profile deliveries directly from their CSV files, before anything is loaded or rejected."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import arrays_zip, count, inline, row_number

from touchline.operators.reshape import with_literal_columns, union_tables
from touchline.profiling.columns import count_shapes
from touchline.schemas import EXPORT_COLUMNS
from touchline.sources.csv_exports import read_raw_csv
from touchline.sources.landing import Delivery, list_export_paths
from touchline.sources.scratch import scratch_scope, store
from touchline.sources.tables import create_control_table
from touchline.sources.versions import VersionStore, new_output, read_table_versions

log = logging.getLogger(__name__)

_SHAPES_SCHEMA = (
    "export_name string, column_name string, shape string, row_count bigint, example string, share double, "
    "is_mixed boolean"
)
_SKIPPED_SCHEMA = "export_name string, file string, problem string, records bigint"


def profile_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return shape counts per column and skipped record counts for a delivery's exports, accepting any header."""
    paths = {
        export: matches
        for export in EXPORT_COLUMNS
        if (matches := list_export_paths(spark, folder, export))
    }
    if not paths:
        return create_control_table(spark, [], _SHAPES_SCHEMA), create_control_table(
            spark, [], _SKIPPED_SCHEMA
        )
    records = union_tables(
        with_literal_columns(read_raw_csv(spark, files), export_name=export)
        for export, files in paths.items()
    )
    cells = records.filter("problem IS NULL").select(
        "export_name",
        inline(arrays_zip("names", "values")).alias("column_name", "value"),
    )
    skipped = records.filter("problem IS NOT NULL").groupBy(
        "export_name", "file", "problem"
    )
    return count_shapes(cells, ["export_name", "column_name"]), skipped.agg(
        count("*").alias("records")
    )


class DeliveryProfiles:
    """Stores one data profile per delivery under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def profile(self, delivery: Delivery) -> None:
        """Profile a delivery's folder, replacing any earlier profile, and log a warning if records were skipped."""
        with scratch_scope(self.spark), new_output(
            self.spark, self._profiles(delivery).root
        ) as folder:
            shapes, skipped = profile_folder(self.spark, delivery.folder)
            store(shapes, f"{folder}/shapes")
            if problems := dict(
                store(skipped, f"{folder}/skipped")
                .groupBy("problem")
                .sum("records")
                .collect()
            ):
                log.warning(
                    "the profile of delivery %s skips records: %s",
                    delivery.delivery_id,
                    problems,
                )

    def shapes(self, deliveries: Sequence[Delivery]) -> DataFrame:
        """Return the stored profiles of ``deliveries``. ``is_new`` flags each shape's first occurrence among them."""
        arrivals = [
            (delivery.delivery_id, delivery.arrived_at) for delivery in deliveries
        ]
        arrivals_df = create_control_table(
            self.spark, arrivals, "delivery_id bigint, arrived_at timestamp_ntz"
        )
        window = Window.partitionBy("export_name", "column_name", "shape").orderBy(
            "arrived_at", "delivery_id"
        )
        shapes_df = self._read(deliveries, "shapes", _SHAPES_SCHEMA).join(
            arrivals_df, "delivery_id"
        )
        return shapes_df.withColumn("is_new", row_number().over(window) == 1).drop(
            "arrived_at"
        )

    def skipped(self, deliveries: Sequence[Delivery]) -> DataFrame:
        """Return the number of records skipped during profiling, by file and reason."""
        return self._read(deliveries, "skipped", _SKIPPED_SCHEMA)

    def _read(
        self, deliveries: Sequence[Delivery], table_name: str, schema: str
    ) -> DataFrame:
        latest_versions = {
            d.delivery_id: version
            for d in deliveries
            if (version := self._profiles(d).latest())
        }
        return read_table_versions(
            self.spark, latest_versions, table_name, schema, "delivery_id"
        )

    def _profiles(self, delivery: Delivery) -> VersionStore:
        return VersionStore(self.spark, f"{self.root}/{delivery.delivery_id}")
