"""Data quality gate that validates each layer of a run and records the results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Row, SparkSession

from touchline.quality.assertions import Assertion
from touchline.quality.report import REPORT_SCHEMA, quality_report, row_counts
from touchline.quality.rules import TABLES_BY_LAYER, Rule
from touchline.sources.tables import Tables, create_control_table

ROW_COUNTS_SCHEMA = "dataset string, row_count bigint"

_ID_COLUMNS = (
    ("raw_leads", "lead_id"),
    ("raw_conversions", "conversion_id"),
    ("raw_conversions", "lead_id"),
)


class QualityGate:
    """Tracks one result per rule and one row count per table for the layers checked so far."""

    def __init__(
        self,
        spark: SparkSession,
        rules: Sequence[Rule],
        window_days: int,
        own_assertions: Mapping[str, Assertion] | None = None,
    ) -> None:
        self.spark = spark
        self.rules = rules
        self.window_days = window_days
        self.own_assertions = own_assertions
        self.results: dict[int, Row] = {}
        self.row_counts: dict[str, int] = {}
        self._malformed_ids = 0

    def check(self, layer: str, tables: Tables) -> str | None:
        """Evaluate a layer's rules on any tables they reference. Return an error summary, or None if there are no errors.

        Malformed IDs would crash staging, so the scan for the raw rules also counts them and they stop the run
        as a validation failure instead. Raw rules that may need downstream tables are deferred until after that scan.
        """
        rules = [rule for rule in self.rules if rule.layer == layer]
        if layer == "raw":
            id_rules = build_id_parse_rules(
                max((rule.rule_id for rule in self.rules), default=0) + 1
            )
            self._grade(
                [
                    *id_rules,
                    *(
                        rule
                        for rule in rules
                        if rule.reads_only(TABLES_BY_LAYER[layer])
                    ),
                ],
                tables,
            )
            self._malformed_ids = sum(
                self.results.pop(id_rule.rule_id).failures for id_rule in id_rules
            )
            if self._malformed_ids or self._errors(rules):
                return self._errors(rules)
        elif self._malformed_ids:
            return f"{self._malformed_ids} malformed ids"

        self._grade(
            [rule for rule in rules if rule.rule_id not in self.results], tables
        )
        if tables_to_count := {
            name: tables[name]
            for name in TABLES_BY_LAYER[layer]
            if name not in self.row_counts
        }:
            self.row_counts.update(row_counts(tables_to_count).collect())
        return self._errors(rules)

    def store(self, folder: str) -> None:
        """Write ``rule_results`` and ``row_counts`` under a new folder."""
        audit_tables = {
            "rule_results": create_control_table(
                self.spark, self.results.values(), REPORT_SCHEMA
            ),
            "row_counts": create_control_table(
                self.spark, self.row_counts.items(), ROW_COUNTS_SCHEMA
            ),
        }
        for name, table in audit_tables.items():
            table.coalesce(1).write.parquet(f"{folder}/{name}")

    def _grade(self, rules: Sequence[Rule], tables: Tables) -> None:
        for row in (
            quality_report(
                tables, rules, self.window_days, self.own_assertions
            ).collect()
            if rules
            else ()
        ):
            self.results[row.rule_id], self.row_counts[row.checked_table] = (
                row,
                row.table_rows,
            )

    def _errors(self, rules: Sequence[Rule]) -> str | None:
        results = (
            self.results[rule.rule_id] for rule in rules if rule.rule_id in self.results
        )
        errors = (row for row in results if row.verdict == "error")
        return (
            ", ".join(
                f"rule {row.rule_id} has {row.failures} failures" for row in errors
            )
            or None
        )


def build_id_parse_rules(first_rule_id: int = 1) -> list[Rule]:
    """Build rules that flag IDs that staging cannot parse."""
    numbered_columns = enumerate(_ID_COLUMNS, first_rule_id)
    return [
        Rule(rule_id, "raw", table, "integer", (column,))
        for rule_id, (table, column) in numbered_columns
    ]
