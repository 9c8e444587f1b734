"""Atomic outputs on plain Parquet: write to a new directory, then publish it with a commit marker.

Nothing is overwritten or deleted. Readers never see partial writes, and a job that fails at any point can
be safely rerun. Assumes a single writer per directory.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, split_part

from touchline.sources.files import HadoopFileSystem
from touchline.sources.scratch import create_job_output_dir
from touchline.sources.tables import create_control_table


@dataclass(frozen=True)
class Version:
    number: int
    folder: str
    notes: dict[str, Any]


class VersionStore:
    """Manages the numbered, committed output versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = HadoopFileSystem(spark, root)

    def __contains__(self, number: int) -> bool:
        return self._files.exists(self._marker(number))

    def __getitem__(self, number: int) -> Version:
        marker = json.loads(self._files.read_text(self._marker(number)))
        return Version(number, f"{self.root}/{marker['folder']}", marker["notes"])

    def numbers(self) -> list[int]:
        return sorted(
            int(name.removesuffix(".json"))
            for name in self._files.names(f"{self.root}/_commits")
        )

    def next_number(self) -> int:
        return max(self.numbers(), default=0) + 1

    def all(self) -> list[Version]:
        return [self[number] for number in self.numbers()]

    def latest(self) -> Version | None:
        numbers = self.numbers()
        return self[numbers[-1]] if numbers else None

    def draft(self) -> str:
        """Return a unique staging directory path that is not visible to readers until committed."""
        return f"{self.root}/{uuid.uuid4().hex}"

    def commit(
        self, staging_dir: str, number: int | None = None, **notes: Any
    ) -> Version:
        """Commit ``staging_dir`` as version ``number`` (default: next). An existing version is returned unchanged."""
        number = self.next_number() if number is None else number
        if number not in self:
            marker = {"folder": staging_dir.rpartition("/")[2], "notes": notes}
            self._files.create_text(self._marker(number), json.dumps(marker))
        return self[number]

    def unused_folders(self, retained_versions: Iterable[Version]) -> list[str]:
        """List directories of unretained versions and uncommitted writes. Delete them only when no writer is active."""
        dir_names = (
            name
            for name in self._files.names(self.root)
            if re.fullmatch("[0-9a-f]{32}", name)
        )
        return sorted(
            {f"{self.root}/{name}" for name in dir_names}
            - {version.folder for version in retained_versions}
        )

    def _marker(self, number: int) -> str:
        return f"{self.root}/_commits/{number}.json"


@contextmanager
def new_output(spark: SparkSession, output_dir: str | None) -> Iterator[str]:
    """Yield a staging directory for all tables of a job run, and commit it as the latest version on success."""
    version_store = VersionStore(
        spark, output_dir or create_job_output_dir(spark, "output")
    )
    staging_dir = version_store.draft()
    yield staging_dir
    version_store.commit(staging_dir)


def get_latest_output_dir(spark: SparkSession, output_dir: str) -> str:
    """Return the output directory of a job's latest successful run."""
    if (latest := VersionStore(spark, output_dir).latest()) is None:
        raise LookupError(f"no job has finished in {output_dir}")
    return latest.folder


def read_table_versions(
    spark: SparkSession,
    versions: Mapping[int, Version],
    table_name: str,
    schema: str,
    version_col: str,
) -> DataFrame:
    """Read ``<folder>/<table_name>`` for all given versions in one Parquet scan, adding their numbers as ``version_col``."""
    if not versions:
        return create_control_table(spark, [], f"{version_col} bigint, {schema}")
    version_dirs = [
        (number, version.folder.rpartition("/")[2])
        for number, version in versions.items()
    ]
    df = spark.read.schema(schema).parquet(
        *(f"{version.folder}/{table_name}" for version in versions.values())
    )
    with_dir_df = df.withColumn(
        "_folder", split_part("_metadata.file_path", lit("/"), lit(-3))
    )
    return (
        create_control_table(
            spark, version_dirs, f"{version_col} bigint, _folder string"
        )
        .join(with_dir_df, "_folder")
        .drop("_folder")
    )
