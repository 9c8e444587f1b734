"""Grading many rules at once. All column rules of a table, and its row count, share one scan and one shuffle."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import batched
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from touchline.functions.quoting import identifier
from touchline.operators.reshape import labelled, stack
from touchline.quality.assertions import Assertion, failure_counters
from touchline.quality.rules import ASSERTION, Rule
from touchline.settings import WINDOW_DAYS
from touchline.sources.tables import Tables, control_table

REPORT_SCHEMA = (
    "rule_id bigint, layer string, checked_table string, rule_kind string, failures bigint, table_rows bigint, "
    "verdict string"
)
_DECLARED = (
    "rule_id bigint, layer string, checked_table string, rule_kind string, severity string, "
    "baseline_per_mille bigint, baseline bigint"
)
# These kinds compare rows with each other. All others judge each row by itself.
_COMPARING = ("unique", "accepted_values", "relationship")
_RULES_PER_MASK = 62


class _Evidence(NamedTuple):
    """What the ``rows`` of a table give for the ``topic`` with this index: a ``number``, or some values as texts.

    Evidence that ``clears`` values of its topic may also be counted for another one, which it ``doubles_as``.
    """

    table: str
    topic: int
    rows: Column
    number: Column | None = None
    texts: Sequence[str] = ()
    clears: bool = False
    doubles_as: int | None = None


def quality_report(
    tables: Tables,
    rules: Sequence[Rule],
    window_days: int = WINDOW_DAYS,
    own_assertions: Mapping[str, Assertion] | None = None,
) -> DataFrame:
    """One row per rule, with its failures and the verdict ``pass``, ``warn`` or ``error``.

    Rules may also name ``own_assertions``: functions that take the tables and return the violating rows.
    """
    if not rules:
        return control_table(_session(tables), [], REPORT_SCHEMA)
    counters = failure_counters(window_days, own_assertions or {})
    counts = [_column_rule_counts(tables, rules)]
    for rule in (rule for rule in rules if rule.rule_kind == ASSERTION):
        if rule.rule_args[0] not in counters:
            raise ValueError(
                f"rule {rule.rule_id}: unknown assertion {rule.rule_args[0]!r}"
            )
        counts.append(
            labelled(
                counters[rule.rule_args[0]](tables).toDF("failures"),
                rule_id=rule.rule_id,
            )
        )
    summed = (
        stack(counts)
        .groupBy("rule_id")
        .agg(*(F.sum(name).alias(name) for name in ("failures", "table_rows")))
    )

    schema = StructType.fromDDL(_DECLARED)
    declared = control_table(
        _session(tables), map(attrgetter(*schema.names), rules), schema
    )
    is_tolerated = expr(
        "coalesce(failures <= baseline, failures * 1000 <= baseline_per_mille * table_rows)"
    )
    return (
        declared.join(summed, "rule_id", "left")
        .fillna(0, ["failures", "table_rows"])
        .withColumn("verdict", verdict(is_tolerated))
        .drop("severity", "baseline_per_mille", "baseline")
    )


def verdict(is_tolerated: Column) -> Column:
    """The verdict on a row with ``failures`` and a ``severity``."""
    only_warns = (col("severity") == "warn") | is_tolerated
    return (
        when(col("failures") == 0, "pass").when(only_warns, "warn").otherwise("error")
    )


def rule_violations(tables: Tables, rules: Sequence[Rule]) -> DataFrame:
    """The values behind every failing column rule, as text, with the number of offending rows."""
    rules = [rule for rule in rules if rule.rule_kind != ASSERTION]
    topics = control_table(
        _session(tables),
        [
            (topic, rule.rule_id, rule.rule_kind, rule.column)
            for topic, rule in enumerate(rules)
        ],
        "topic int, rule_id bigint, rule_kind string, column_name string",
    )
    if not rules:
        return topics.selectExpr(
            "rule_id", "column_name", "string(NULL) AS bad_value", "0L AS row_count"
        )
    evidence = _values_under_all(dict(enumerate(rules)), tables)
    return (
        _tally(tables, evidence)
        .join(broadcast(topics), "topic")
        .filter("rule_kind != 'unique' OR row_count > 1")
        .groupBy(
            "rule_id",
            "column_name",
            expr("coalesce(text, string(number)) AS bad_value"),
        )
        .agg(F.sum("row_count").alias("row_count"))
    )


def row_counts(tables: Tables) -> DataFrame:
    """The ``row_count`` of each ``dataset``."""
    return stack(
        labelled(table.agg(count("*").alias("row_count")), dataset=name)
        for name, table in tables.items()
    )


def _column_rule_counts(tables: Tables, rules: Sequence[Rule]) -> DataFrame:
    """Rows that add up to the ``failures`` of each column rule, and to the ``table_rows`` of every rule.

    A row reports all rules that judge it alone in one number, with a bit for each that it fails. Few such masks
    occur, so each task sends a handful of counts. Values travel only for the rules that compare rows.
    """
    evidence: list[_Evidence] = []
    readers: list[tuple] = []
    for name in dict.fromkeys(rule.checked_table for rule in rules):
        for some in batched(
            (rule for rule in rules if rule.checked_table == name), _RULES_PER_MASK
        ):
            mask = lit(0).cast("bigint")
            for bit, rule in enumerate(some):
                readers.append((len(evidence), rule.rule_id, rule.rule_kind, bit))
                if rule.rule_kind not in (*_COMPARING, ASSERTION):
                    mask += when(rule.suspects(tables[name]), 1 << bit).otherwise(0)
            evidence.append(_Evidence(name, len(evidence), lit(True), mask))
    comparing = dict(
        enumerate(
            (rule for rule in rules if rule.rule_kind in _COMPARING),
            start=len(evidence),
        )
    )
    readers += [
        (topic, rule.rule_id, rule.rule_kind, None) for topic, rule in comparing.items()
    ]
    evidence += _values_under_all(comparing, tables)

    topics = control_table(
        _session(tables),
        readers,
        "topic int, rule_id bigint, rule_kind string, bit int",
    )
    failures = """CASE WHEN bit IS NOT NULL THEN getbit(number, bit) * row_count
        WHEN rule_kind = 'unique' THEN int(row_count > 1) WHEN rule_kind = 'accepted_values' THEN 1
        ELSE row_count END AS failures"""
    tallied = _tally(tables, evidence).join(broadcast(topics), "topic")
    return tallied.selectExpr(
        "rule_id", failures, "if(bit IS NULL, 0, row_count) AS table_rows"
    )


def _values_under_all(rules: Mapping[int, Rule], tables: Tables) -> list[_Evidence]:
    """The values under rules, given by topic. A unique key that a relationship refers to is sent once for both."""
    pieces = {
        topic: _values_under(rule, topic, tables) for topic, rule in rules.items()
    }
    keys = {
        (rule.checked_table, rule.column): topic
        for topic, rule in rules.items()
        if rule.rule_kind == "unique"
        and len(rule.column_names) == 1
        and not rule.only_if
    }
    for topic, rule in rules.items():
        if (
            rule.rule_kind == "relationship"
            and (unique := keys.pop(tuple(rule.rule_args), None)) is not None
        ):
            (children, parents), (key,) = pieces[topic], pieces.pop(unique)
            pieces[topic] = [
                children,
                parents._replace(rows=key.rows, doubles_as=unique),
            ]
    return [piece for found in pieces.values() for piece in found]


def _values_under(rule: Rule, topic: int, tables: Tables) -> list[_Evidence]:
    """The values that a rule suspects. The parent table of a relationship clears those that it has."""
    columns = rule.column_names if rule.rule_kind == "unique" else [rule.column]
    pieces = [
        _Evidence(
            rule.checked_table,
            topic,
            rule.suspects(tables[rule.checked_table]),
            texts=columns,
        )
    ]
    if rule.rule_kind == "relationship":
        pieces.append(
            _Evidence(
                rule.rule_args[0],
                topic,
                lit(True),
                texts=rule.rule_args[1:],
                clears=True,
            )
        )
    if all(
        [dict(tables[piece.table].dtypes).get(name) for name in piece.texts]
        == ["bigint"]
        for piece in pieces
    ):
        return [
            piece._replace(number=col(piece.texts[0]), texts=()) for piece in pieces
        ]
    return pieces


def _tally(tables: Tables, evidence: Sequence[_Evidence]) -> DataFrame:
    """The ``row_count`` of each ``topic`` and value that nothing has cleared."""
    by_table: dict[str, list[Column]] = defaultdict(list)
    for piece in evidence:
        first, *others = [*map(identifier, piece.texts)] or ["NULL"]
        rest = f"to_json(struct({', '.join(others)}))" if others else "string(NULL)"
        fields = (
            f"{piece.topic} AS topic",
            f"string({first}) AS text",
            f"{rest} AS rest",
            f"{piece.clears} AS clears",
        )
        number = lit(piece.number).cast("bigint").alias("number")
        by_table[piece.table].append(
            when(piece.rows, struct(number, *map(expr, fields)))
        )
    pieces = stack(
        tables[name].select(inline(array(*found))) for name, found in by_table.items()
    )
    is_cleared = col("clearing") > 0
    topic = when(~is_cleared, col("topic"))
    for piece in (piece for piece in evidence if piece.doubles_as is not None):
        topic = topic.when(col("topic") == piece.topic, piece.doubles_as)
    row_count = when(is_cleared, col("clearing")).otherwise(col("row_count"))
    return (
        pieces.filter("topic IS NOT NULL")
        .groupBy("topic", "number", "text", "rest")
        .agg(count("*").alias("row_count"), count_if("clears").alias("clearing"))
        .select(topic.alias("topic"), "number", "text", row_count.alias("row_count"))
        .filter("topic IS NOT NULL")
    )


def _session(tables: Tables) -> SparkSession:
    return next(iter(tables.values())).sparkSession
