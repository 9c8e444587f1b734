"""Utilities for the landing zone, which stores CSV files in one directory per delivery."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from touchline.sources.csv_records import TEXT_OPTIONS
from touchline.sources.files import HadoopFileSystem
from touchline.sources.tables import collect_control_rows

FILE_KEY = ("delivery_id", "export_name", "file_id")
LANDING_SCHEMA = "value string, delivery_id bigint, export_name string, file_id bigint"


@dataclass(frozen=True, order=True)
class Delivery:
    """One full export of leads and contracts. Deliveries are ordered by arrival time."""

    arrived_at: datetime
    delivery_id: int
    folder: str = field(compare=False)

    @property
    def notes(self) -> dict[str, object]:
        return {
            "arrived_at": self.arrived_at.isoformat(),
            "delivery_id": self.delivery_id,
            "landed_in": self.folder,
        }

    @classmethod
    def from_notes(cls, metadata: Mapping[str, Any]) -> Delivery:
        return cls(
            datetime.fromisoformat(metadata["arrived_at"]),
            metadata["delivery_id"],
            metadata["landed_in"],
        )


def read_deliveries(deliveries_df: DataFrame, landing_dir: str) -> list[Delivery]:
    """Collect a ``deliveries`` table in arrival order, resolving each delivery's path under ``landing_dir``."""
    rows = collect_control_rows(deliveries_df, "deliveries")
    return sorted(
        Delivery(
            row.arrived_at,
            row.delivery_id,
            get_delivery_dir(landing_dir, row.delivery_id),
        )
        for row in rows
    )


def write_landing_files(records_df: DataFrame, landing_dir: str) -> None:
    """Rebuild the CSV files from an ``export_records`` table and append them to the landing zone.

    Files are written in parallel. The sort can spill to disk, so a file does not need to fit in memory.
    """
    sorted_df = records_df.repartition("file_id").sortWithinPartitions(
        *FILE_KEY, "record_no"
    )
    writer = (
        sorted_df.select(*FILE_KEY, "record_text")
        .write.mode("append")
        .options(**TEXT_OPTIONS)
    )
    writer.partitionBy(*FILE_KEY).text(landing_dir)


def extract_file_id(path: Column | str) -> Column:
    """Extract the ``file_id`` partition value from a landing file path."""
    return regexp_extract(path, r"/file_id=(-?[0-9]+)/[^/]+\z", 1).try_cast("bigint")


def get_delivery_dir(landing_dir: str, delivery_id: int) -> str:
    return f"{landing_dir}/delivery_id={delivery_id}"


def list_landed_delivery_ids(spark: SparkSession, landing_dir: str) -> list[int]:
    return sorted(
        int(name.removeprefix("delivery_id="))
        for name in HadoopFileSystem(spark, landing_dir).names(landing_dir)
    )


def list_export_paths(
    spark: SparkSession, delivery_dir: str, export_name: str
) -> list[str]:
    """List the paths that belong to one export in a delivery.

    Matches names such as ``leads.csv``, ``leads-2.csv.gz``, ``leads/`` and ``export_name=leads/``.
    Other names, such as ``leads.csv.bak`` or ``leads-old.csv``, are ignored.
    """
    name_pattern = re.compile(
        rf"(export_name=)?{export_name}|{export_name}(-[0-9]+)?\.csv(\.gz|\.bz2)?"
    )
    return [
        f"{delivery_dir}/{name}"
        for name in HadoopFileSystem(spark, delivery_dir).names(delivery_dir)
        if name_pattern.fullmatch(name)
    ]
