"""Raw layer ingestion: each export is stored unmodified, as string columns plus a load timestamp."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.reshape import with_literal_columns, union_tables
from touchline.plans.steps import run_concurrently
from touchline.schemas import EXPORT_COLUMNS, TABLE_SCHEMAS
from touchline.sources.csv_exports import parse_export
from touchline.sources.csv_records import read_records
from touchline.sources.files import HadoopFileSystem
from touchline.sources.landing import (
    get_delivery_dir,
    list_export_paths,
    list_landed_delivery_ids,
)
from touchline.sources.scratch import store
from touchline.sources.tables import create_control_table
from touchline.sources.versions import Version, VersionStore

log = logging.getLogger(__name__)


class MissingExportError(Exception):
    """Raised when a delivery has no files for an export, or only empty ones. The export may just be late."""


class RawLayer:
    """Manages the raw tables under ``root``. Reloading a delivery replaces its previous load."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def load(self, export: str, delivery_id: int, folder: str) -> dict[str, int]:
        """Load an export from a delivery folder and return problem counts by type. Any problem rejects the whole load."""
        paths = list_export_paths(self.spark, folder, export)
        if not paths:
            raise MissingExportError(f"no {export} export in {folder}")
        loads = self._loads(export, delivery_id)
        draft_dir = loads.draft()
        records = read_records(self.spark, paths)
        parsed = store(parse_export(records, EXPORT_COLUMNS[export]), draft_dir)
        problem_counts = dict(parsed.groupBy("problem").count().collect())
        if not problem_counts and records.isEmpty():
            raise MissingExportError(
                f"the {export} export in {folder} has not even a header"
            )
        problem_counts.pop(None, None)
        loads.commit(draft_dir, problems=problem_counts)
        if problem_counts:
            log.error(
                "rejected the %s export of delivery %s: %s",
                export,
                delivery_id,
                problem_counts,
            )
        return problem_counts

    def load_landed(self, export: str, landing_dir: str) -> None:
        """Load the given export from every landed delivery that contains it."""
        folders = {
            delivery_id: get_delivery_dir(landing_dir, delivery_id)
            for delivery_id in list_landed_delivery_ids(self.spark, landing_dir)
        }
        available = {
            delivery_id: folder
            for delivery_id, folder in folders.items()
            if list_export_paths(self.spark, folder, export)
        }
        list(
            run_concurrently(
                self.spark,
                (
                    partial(self.load, export, *delivery)
                    for delivery in available.items()
                ),
            )
        )

    def read(self, export: str) -> DataFrame:
        """Read all accepted loads of an export, adding a ``delivery_id`` column."""
        return self._gather(export, TABLE_SCHEMAS[f"raw_{export}"], rejected=False)

    def folders(self, delivery_id: int) -> dict[str, str]:
        """Return a delivery's raw table folders by table name. Later loads do not modify these folders."""
        loads = {
            export: self._loads(export, delivery_id).latest()
            for export in EXPORT_COLUMNS
        }
        if any(load is None or load.notes["problems"] for load in loads.values()):
            raise LookupError(f"an export of delivery {delivery_id} was not accepted")
        return {f"raw_{export}": load.folder for export, load in loads.items()}

    def rejections(self, export: str) -> DataFrame:
        """Return the records that caused loads to be rejected, with their delivery, file and problem."""
        records = self._gather(
            export, "file string, problem string, record string", rejected=True
        )
        return records.filter("problem IS NOT NULL")

    def _gather(self, export: str, schema: str, rejected: bool) -> DataFrame:
        tables = [create_control_table(self.spark, [], f"delivery_id bigint, {schema}")]
        for delivery_id in map(
            int, HadoopFileSystem(self.spark, self.root).names(f"{self.root}/{export}")
        ):
            version = self._loads(export, delivery_id).latest()
            if version and bool(version.notes["problems"]) == rejected:
                tables.append(
                    with_literal_columns(
                        self._open(version, schema), delivery_id=delivery_id
                    )
                )
        return union_tables(tables)

    def _open(self, version: Version, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(version.folder)

    def _loads(self, export: str, delivery_id: int) -> VersionStore:
        return VersionStore(self.spark, f"{self.root}/{export}/{delivery_id}")
