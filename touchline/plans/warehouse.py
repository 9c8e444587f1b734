"""Published marts and their source tables, as queried by analysts and reports."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import Any

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from touchline.plans.history import ContractHistory
from touchline.plans.layers import Layers
from touchline.schemas import MART_SCHEMAS
from touchline.settings import DEFAULTS, Settings
from touchline.sources.versions import Version, VersionStore

_WHITESPACE_OR_COMMENT = r"(?:\s|--[^\n]*+|/\*.*?\*/)"
_DESCRIBE_PATTERN = re.compile(
    rf"{_WHITESPACE_OR_COMMENT}*+(?:DESC|DESCRIBE|SHOW)\b", re.IGNORECASE | re.DOTALL
)
_EXPLAIN_PATTERN = re.compile(
    rf"(?:{_WHITESPACE_OR_COMMENT}*+EXPLAIN\b(?:\s+(?:EXTENDED|FORMATTED|COST|CODEGEN)\b)?)?",
    _DESCRIBE_PATTERN.flags,
)
_TERMINATOR_PATTERN = re.compile(rf";(?:;|{_WHITESPACE_OR_COMMENT})*+\Z", re.DOTALL)


def read_marts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the four marts from a published or unpublished folder, keyed by name."""
    return {
        name: spark.read.schema(schema).parquet(f"{folder}/{name}")
        for name, schema in MART_SCHEMAS.items()
    }


class Warehouse:
    """Manages the four marts under ``root``. They are published atomically, so readers never mix two builds."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.releases = VersionStore(spark, f"{root}/marts")
        self.history_root = f"{root}/history"

    def publish(
        self,
        draft_dir: str,
        raw: Mapping[str, str] | None = None,
        settings: Settings = DEFAULTS,
        **notes: Any,
    ) -> Version:
        """Publish the marts in a ``releases.draft()`` folder as the live release. Earlier releases stay readable.

        ``raw`` and ``settings`` record the raw table folders and the settings used to build the marts.
        """
        return self.releases.commit(
            draft_dir, raw=raw, settings=settings.to_json(), **notes
        )

    def marts(self, release: Version | None = None) -> dict[str, DataFrame]:
        """Return the marts of ``release`` (default: the live release), keyed by name."""
        return read_marts(self.spark, (release or self._live()).folder)

    def tables(self) -> dict[str, DataFrame]:
        """Return the live marts and ``contract_history``, plus the raw and staged tables if raw data was retained."""
        release = self._live()
        tables = self.marts(release)
        if raw_folders := release.notes.get("raw"):
            tables |= Layers.from_folders(
                self.spark, raw_folders, Settings.from_json(release.notes["settings"])
            ).source_tables
        history = ContractHistory(
            self.spark,
            self.history_root,
            ["delivery_id"] if "delivery_id" in release.notes else [],
        )
        return tables | {"contract_history": history.read()}

    def query(self, sql: str) -> DataFrame:
        """Register ``tables`` as temp views and run a read-only query, DESCRIBE, SHOW or EXPLAIN statement.

        Other statements are rejected to guard against mistakes. This does not replace read-only credentials for
        untrusted users.
        """
        for name, table in self.tables().items():
            table.createOrReplaceTempView(name)
        explain_prefix = _EXPLAIN_PATTERN.match(sql)[0]
        # Only queries can be parenthesized, so Spark's parser rejects any statement that writes.
        for query in (sql, _TERMINATOR_PATTERN.sub("", sql)):
            try:
                return self.spark.sql(
                    sql
                    if _DESCRIBE_PATTERN.match(sql)
                    else f"{explain_prefix} (\n{query[len(explain_prefix) :]}\n)"
                )
            except ParseException as error:
                parse_error = error
        raise ValueError(f"not a single read-only query: {sql}") from parse_error

    def _live(self) -> Version:
        if (release := self.releases.latest()) is None:
            raise LookupError(f"nothing has been published in {self.releases.root}")
        return release
