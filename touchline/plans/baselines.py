"""Absolute baselines for known data issues: failure counts up to the baseline warn, and higher counts are errors."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit

from touchline.plans.gate import build_id_parse_rules
from touchline.plans.ingest import MissingExportError, RawLayer
from touchline.plans.layers import Layers
from touchline.plans.refresh import LazyTables
from touchline.plans.steps import run_concurrently
from touchline.quality.assertions import Assertion
from touchline.quality.report import quality_report, verdict
from touchline.quality.rules import Rule, with_baselines
from touchline.schemas import EXPORT_COLUMNS
from touchline.settings import DEFAULTS, Settings
from touchline.sources.batch_tables import KeyedTable
from touchline.sources.landing import Delivery
from touchline.sources.scratch import scratch_scope
from touchline.sources.tables import create_control_table
from touchline.sources.versions import VersionStore


class KnownIssues:
    """Baselines and verdicts stored under ``root``. A daily run with the same root is gated by these baselines."""

    def __init__(
        self, spark: SparkSession, root: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.settings = settings
        self.verdicts = KeyedTable(
            spark, f"{root}/known_issues/verdicts", ["delivery_id", "rule_id"]
        )
        self._baselines = VersionStore(spark, f"{root}/known_issues/baselines")
        self._raw = RawLayer(spark, f"{root}/raw")

    def baselines(self) -> dict[int, int]:
        """Return the tolerated failure count for each rule id."""
        stored = self._baselines.latest()
        return dict(stored.notes["counts"]) if stored else {}

    def fix_baselines(self, counts: Mapping[int, int]) -> None:
        """Store baselines for rules that have none yet. Existing baselines are never overwritten."""
        if counts.keys() - (stored := self.baselines()).keys():
            self._baselines.commit(
                self._baselines.draft(), counts=sorted({**counts, **stored}.items())
            )

    def grade(
        self,
        deliveries: Iterable[Delivery],
        rules: Sequence[Rule],
        custom_assertions: Mapping[str, Assertion] | None = None,
    ) -> DataFrame:
        """Upsert and return verdicts for every delivery that can be staged. The first one sets the baselines.

        Only known issues are evaluated, meaning rules with a positive ``baseline_per_mille``.
        """
        issues, deliveries = [
            rule for rule in rules if rule.baseline_per_mille > 0
        ], sorted(deliveries)
        failure_counts = run_concurrently(
            self.spark,
            [partial(self._count, d, issues, custom_assertions) for d in deliveries],
        )
        rows = []
        for delivery, failures in zip(deliveries, failure_counts, strict=True):
            self.fix_baselines(failures)
            baselined = with_baselines(issues, self.baselines()) if failures else []
            rows += [
                (
                    delivery.delivery_id,
                    r.rule_id,
                    failures[r.rule_id],
                    r.baseline,
                    r.severity,
                )
                for r in baselined
            ]

        schema = "delivery_id bigint, rule_id bigint, failures bigint, baseline bigint, severity string"
        excess = greatest(col("failures") - col("baseline"), lit(0))
        counts = create_control_table(self.spark, rows, schema)
        verdicts = counts.withColumns(
            {"excess": excess, "verdict": verdict(excess == 0)}
        )
        self.verdicts.upsert(
            self.verdicts.batches.next_number(), verdicts.drop("severity")
        )
        return self.verdicts.read()

    def _count(
        self,
        delivery: Delivery,
        issues: Sequence[Rule],
        custom_assertions: Mapping[str, Assertion] | None,
    ) -> dict[int, int]:
        """Count failures by rule id. Return an empty dict if an export is missing, rejected or has a malformed id."""
        try:
            if any(
                self._raw.load(export, delivery.delivery_id, delivery.folder)
                for export in EXPORT_COLUMNS
            ):
                return {}
        except MissingExportError:
            return {}
        tables = LazyTables(
            Layers.from_folders(
                self.spark, self._raw.folders(delivery.delivery_id), self.settings
            )
        )
        with scratch_scope(self.spark):
            if any(
                result.failures
                for result in quality_report(tables, build_id_parse_rules()).collect()
            ):
                return {}
            report = quality_report(
                tables, issues, self.settings.window_days, custom_assertions
            )
            return dict(report.select("rule_id", "failures").collect())
