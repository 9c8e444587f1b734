"""Data quality checks for the raw tables and all downstream tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from touchline.operators.customers import customer_addresses
from touchline.plans import refresh
from touchline.plans.layers import Layers
from touchline.plans.warehouse import Warehouse
from touchline.quality import assertions, report
from touchline.quality.rules import Rule, read_rules
from touchline.queries.assertions import query_assertions
from touchline.sources.scratch import create_job_output_dir, create_scratch_dir, store
from touchline.sources.tables import read_table
from touchline.sources.versions import new_output


def quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate each configured rule as pass, warn or error, and write the report."""
    layers = Layers.read(spark, data_dir).for_many_readers()
    tables = {
        **layers.source_tables,
        **refresh.write_marts(layers, create_scratch_dir(spark)),
    }
    results = report.quality_report(
        tables,
        _load_rules(spark, data_dir),
        layers.window_days,
        query_assertions(data_dir),
    )
    with new_output(spark, output_dir) as output_path:
        return store(results, f"{output_path}/quality_report")


def publish_if_valid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the marts and publish only if no rule reports an error. Return rule counts by layer and verdict."""
    warehouse = Warehouse(
        spark, output_dir or create_job_output_dir(spark, "warehouse")
    )
    layers = Layers.read(spark, data_dir)
    rules = _load_rules(spark, data_dir)
    published, results = refresh.publish_if_valid(
        layers, rules, warehouse, query_assertions(data_dir)
    )
    rule_counts = results.groupBy("layer", "verdict").agg(count("*").alias("rules"))
    return rule_counts.withColumn("published", lit(published))


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that violate each column rule, for the team that owns the source."""
    return report.rule_violations(
        refresh.LazyTables(Layers.read(spark, data_dir)), _load_rules(spark, data_dir)
    )


def raw_format_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unrecognized date formats and non-numeric premiums in the raw tables."""
    layers = Layers.read(spark, data_dir)
    return assertions.raw_format_violations(
        layers.raw_leads, layers.raw_conversions, list(layers.settings.date_formats)
    )


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the journey, monthly and customer mart totals against the lead mart and all contracts."""
    return assertions.reconcile_totals(refresh.LazyTables(Layers.read(spark, data_dir)))


def check_contract_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contracts that reference another person's lead."""
    layers = Layers.read(spark, data_dir)
    return assertions.check_contract_email(
        layers.staged_conversions, layers.staged_leads
    )


def check_linked_is_last_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contracts whose linked lead is not their last touch."""
    layers = Layers.read(spark, data_dir)
    return assertions.check_linked_is_last_touch(layers.mart, layers.contracts)


def check_one_domain_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names with multiple email addresses, which may indicate duplicate customers."""
    layers = Layers.read(spark, data_dir)
    return assertions.check_one_domain_per_name(
        customer_addresses(layers.leads, layers.contracts)
    )


def check_repeat_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of potentially duplicate contracts for the same customer and vertical."""
    layers = Layers.read(spark, data_dir)
    return assertions.check_repeat_contracts(layers.mart, layers.window_days)


def _load_rules(spark: SparkSession, data_dir: str) -> list[Rule]:
    return read_rules(read_table(spark, data_dir, "quality_rules"))
