"""Definitions of the tables derived from the two raw exports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import (
    attribution,
    cohorts,
    consensus,
    customers,
    journeys,
    linking,
    staging,
)
from touchline.operators.cleaning import fill_unknown
from touchline.operators.shorthand import NO_ENCODING, DictionaryEncoder
from touchline.operators.skew import prepare_for_aggregation, sample_for_planning
from touchline.plans.steps import run_concurrently
from touchline.schemas import LOADED_AT, TABLE_SCHEMAS
from touchline.session import get_session_settings
from touchline.settings import DEFAULTS, Settings
from touchline.sources.scratch import materialize
from touchline.sources.tables import read_parquet_dirs, read_table


@dataclass(eq=False)
class Layers:
    """Staged tables and marts derived from a pair of raw tables, each built on first access.

    Most are lazy plans, so consumers benefit from column pruning. The ``stored_`` tables are materialized
    to scratch storage on first use, for operators that scan their input more than once.
    """

    raw_leads: DataFrame
    raw_conversions: DataFrame
    settings: Settings = DEFAULTS

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, settings: Settings | None = None
    ) -> Layers:
        """Create layers from the raw tables in ``data_dir``, using the session settings by default."""
        raw_tables = (
            read_table(spark, data_dir, name)
            for name in ("raw_leads", "raw_conversions")
        )
        return cls(*raw_tables, settings or get_session_settings(spark))

    @classmethod
    def from_folders(
        cls, spark: SparkSession, folders: Mapping[str, str], settings: Settings
    ) -> Layers:
        """Create layers from a mapping of raw table name to folder."""
        raw_tables = (
            read_parquet_dirs(spark, [folders[name]], TABLE_SCHEMAS[name])
            for name in ("raw_leads", "raw_conversions")
        )
        return cls(*raw_tables, settings)

    def for_many_readers(self) -> Layers:
        """Return a copy with both staged tables materialized, so that marts and checks do not recompute them."""
        layers = replace(self)
        steps = [
            partial(materialize, table)
            for table in (self.staged_leads, self.staged_conversions)
        ]
        layers.staged_leads, layers.staged_conversions = run_concurrently(
            self.raw_leads.sparkSession, steps
        )
        layers.contract_rows = layers.staged_conversions
        return layers

    @property
    def source_tables(self) -> dict[str, DataFrame]:
        """The raw and staged tables, keyed by the names used in rules and views."""
        return {
            "raw_leads": self.raw_leads,
            "raw_conversions": self.raw_conversions,
            "stage_leads": self.staged_leads,
            "stage_conversions": self.staged_conversions,
        }

    @property
    def window_days(self) -> int:
        return self.settings.window_days

    @cached_property
    def exports(self) -> dict[str, DataFrame]:
        """The string columns of both raw tables, keyed by table name."""
        return {
            "raw_leads": self.raw_leads.drop(LOADED_AT),
            "raw_conversions": self.raw_conversions.drop(LOADED_AT),
        }

    @cached_property
    def staged_leads(self) -> DataFrame:
        return staging.stage_leads(self.raw_leads, self.settings)

    @cached_property
    def cleaned_conversions(self) -> DataFrame:
        """Cleaned contract rows including duplicates, for consumers that count or drop duplicates themselves."""
        return staging.clean_conversions(self.raw_conversions, self.settings).drop(
            LOADED_AT
        )

    @cached_property
    def staged_conversions(self) -> DataFrame:
        return staging.stage_conversions(self.raw_conversions, self.settings)

    @cached_property
    def leads(self) -> DataFrame:
        return consensus.merge_duplicate_leads(self.staged_leads)

    @cached_property
    def contract_rows(self) -> DataFrame:
        """Cleaned contract rows, with or without duplicates, whichever is cheaper to read."""
        return self.cleaned_conversions

    @cached_property
    def contracts(self) -> DataFrame:
        return linking.distinct_contracts(self.contract_rows)

    @cached_property
    def linked_contracts(self) -> DataFrame:
        return linking.link_contracts(self.contracts, self.leads)

    @cached_property
    def stored_leads(self) -> DataFrame:
        """The deduplicated leads, limited to the columns needed to link them to contracts."""
        return materialize(
            self.leads.select("lead_id", "email", "vertical", "lead_date")
        )

    @cached_property
    def stored_links(self) -> DataFrame:
        """The linked contracts, with the email and date of the leads they reference."""
        return materialize(
            linking.link_with_lead_details(self.contracts, self.stored_leads)
        )

    @cached_property
    def shorthand(self) -> DictionaryEncoder:
        """A dictionary encoder for frequent verticals, sources and regions."""
        sample = fill_unknown(
            sample_for_planning(self.staged_leads), consensus.DIMENSIONS
        )
        return DictionaryEncoder.learn(sample, consensus.DIMENSIONS)

    @cached_property
    def mart(self) -> DataFrame:
        return self._mart(NO_ENCODING)

    @cached_property
    def whole_mart(self) -> DataFrame:
        """The same rows as ``mart``, using dictionary encoding to reduce shuffle size when all columns are read."""
        return self._mart(self.shorthand)

    @cached_property
    def stored_mart(self) -> DataFrame:
        return materialize(self.whole_mart)

    @cached_property
    def stored_touchpoints(self) -> DataFrame:
        """The converted rows of the mart."""
        return materialize(self.mart.filter("is_converted"))

    @cached_property
    def monthly(self) -> DataFrame:
        return cohorts.cohort_kpis(
            materialize(cohorts.cohort_totals(self.mart)), self.window_days
        )

    @cached_property
    def journeys(self) -> DataFrame:
        return journeys.customer_journeys(
            self.stored_mart, self.window_days, shorthand=self.shorthand
        )

    @cached_property
    def customers(self) -> DataFrame:
        required_columns = (
            "lead_id",
            "email",
            "lead_date",
            "source",
            "vertical",
            "conversion_id",
            "is_last_touch",
        )
        mart = materialize(self.mart.select(*required_columns))
        return customers.customer_lifecycle(
            mart, linking.with_attributed_vertical(self.contracts, mart)
        )

    def _mart(self, shorthand: DictionaryEncoder) -> DataFrame:
        hot_keys = attribution.AttributionHotKeys.find(
            self.staged_leads, self.contract_rows
        )
        prepared_leads = prepare_for_aggregation(
            self.staged_leads,
            "lead_id",
            partial(shorthand.repartition, day="created_at"),
        )
        leads = consensus.merge_duplicate_leads(prepared_leads)
        return attribution.lead_attribution(
            leads, self.contracts, self.window_days, hot_keys, shorthand
        )
