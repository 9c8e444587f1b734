"""Declarative data quality rules and the predicates that select their candidate violations."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from touchline.functions.numbers import is_malformed_id
from touchline.functions.text import non_blank
from touchline.quality import checks
from touchline.schemas import MART_SCHEMAS
from touchline.sources.tables import collect_control_rows

TABLES_BY_LAYER = {
    "raw": ("raw_leads", "raw_conversions"),
    "staging": ("stage_leads", "stage_conversions"),
    "marts": tuple(MART_SCHEMAS),
}
ASSERTION = "assertion"


@dataclass(frozen=True)
class Rule:
    """A data quality check on a single table.

    ``rule_args`` holds the accepted values or shapes, the parent table and column of a relationship, the
    predicate of an expression, or the name of an assertion. ``only_if`` names a boolean column that selects
    the rows to check. Failures are an error unless ``severity`` is ``warn`` or they stay within
    ``baseline_per_mille`` failures per 1,000 rows, so a known issue only warns until it exceeds its baseline.
    An absolute ``baseline`` overrides that rate: with 4, four failures warn and five are an error.
    """

    rule_id: int
    layer: str
    checked_table: str
    rule_kind: str
    column_names: tuple[str, ...] = ()
    rule_args: tuple[str, ...] = ()
    min_value: int | None = None
    max_value: int | None = None
    only_if: str | None = None
    severity: str = "error"
    baseline_per_mille: int = 0
    baseline: int | None = None

    def __post_init__(self) -> None:
        choices = {
            "layer": tuple(TABLES_BY_LAYER),
            "rule_kind": (*_CANDIDATE_PREDICATES, ASSERTION),
            "severity": ("error", "warn"),
        }
        for name, allowed in choices.items():
            if getattr(self, name) not in allowed:
                raise ValueError(
                    f"rule {self.rule_id}: {name} must be one of {allowed}, not {getattr(self, name)!r}"
                )

    @property
    def column(self) -> str:
        """The column whose values are reported."""
        return self.column_names[0]

    def reads_only(self, table_names: Collection[str]) -> bool:
        """Return whether the rule depends only on the given tables. False for assertions, which may read any table."""
        parent_tables = self.rule_args[:1] if self.rule_kind == "relationship" else ()
        return self.rule_kind != ASSERTION and {
            self.checked_table,
            *parent_tables,
        } <= set(table_names)

    def suspects(self, df: DataFrame) -> Column:
        """Flag rows that fail the rule or, for ``unique`` and ``relationship``, need a cross-row comparison."""
        is_candidate = _CANDIDATE_PREDICATES[self.rule_kind](self, df)
        return col(self.only_if) & is_candidate if self.only_if else is_candidate


_CANDIDATE_PREDICATES: dict[str, Callable[[Rule, DataFrame], Column]] = {
    "not_null": lambda rule, _: col(rule.column).isNull(),
    "unique": lambda rule, _: (
        lit(True) if len(rule.column_names) > 1 else col(rule.column).isNotNull()
    ),
    "relationship": lambda rule, _: col(rule.column).isNotNull(),
    "accepted_values": lambda rule, _: checks.is_not_accepted(
        rule.column, rule.rule_args
    ),
    "range": lambda rule, df: checks.is_out_of_range(
        df, rule.column, rule.min_value, rule.max_value
    ),
    "at_most": lambda rule, _: checks.exceeds_last_column(rule.column_names),
    "shape": lambda rule, _: checks.has_unexpected_shape(rule.column, rule.rule_args),
    "decimal": lambda rule, _: checks.is_unparseable_amount(rule.column),
    "integer": lambda rule, _: is_malformed_id(non_blank(rule.column)),
    "expression": lambda rule, _: ~expr(rule.rule_args[0]),
}


def read_rules(rules_df: DataFrame) -> list[Rule]:
    """Load the rules from a ``quality_rules`` table, sorted by rule ID."""
    return [
        Rule(
            **{
                **row.asDict(),
                "column_names": tuple(row.column_names),
                "rule_args": tuple(row.rule_args),
            }
        )
        for row in sorted(
            collect_control_rows(rules_df, "quality rules"), key=lambda row: row.rule_id
        )
    ]


def with_baselines(rules: Iterable[Rule], baselines: Mapping[int, int]) -> list[Rule]:
    """Fill in missing absolute baselines from ``baselines``, which is keyed by rule ID."""
    return [
        (
            replace(rule, baseline=baselines.get(rule.rule_id))
            if rule.baseline is None
            else rule
        )
        for rule in rules
    ]
