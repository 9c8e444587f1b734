"""Streaming jobs for incoming contract rows and full contract exports."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, when
from pyspark.sql.streaming import DataStreamWriter

from touchline.operators.history import contract_states
from touchline.operators.linking import MATCHED, link_contracts
from touchline.operators.reshape import with_literal_columns, union_tables
from touchline.operators.staging import stage_conversions
from touchline.plans.history import ContractHistory
from touchline.plans.records import RecordStore
from touchline.schemas import (
    CONVERSION_COLUMNS,
    LEAD_COLUMNS,
    LOADED_AT,
    STAGED_CONVERSIONS_SCHEMA,
)
from touchline.sources.batch_tables import AppendTable, KeyedTable
from touchline.sources.scratch import materialize
from touchline.streaming.job import StreamJob


class ConversionStagingStream(StreamJob):
    """Cleans, deduplicates and appends incoming ``raw_conversions`` rows, no matter how late a duplicate arrives."""

    @cached_property
    def table(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.root}/table", STAGED_CONVERSIONS_SCHEMA)

    def writer(self) -> DataStreamWriter:
        staged_df = stage_conversions(self.arrivals("raw_conversions"), self.settings)
        return self.each_batch(staged_df, self.table.append)

    def result(self) -> DataFrame:
        return self.table.read()


class ContractHistoryStream(StreamJob):
    """Merges incoming ``conversion_exports`` into the contract history. Each export must arrive atomically.

    An out-of-order export is merged chronologically, provided the newer exports are still in the inbox.
    """

    @cached_property
    def history(self) -> ContractHistory:
        return ContractHistory(self.spark, f"{self.root}/table")

    def writer(self) -> DataStreamWriter:
        return self.each_batch(self.arrivals("conversion_exports"), self._merge)

    def result(self) -> DataFrame:
        return self.history.read()

    def _merge(self, batch_id: int, batch_df: DataFrame) -> None:
        reader = self.spark.read.schema(batch_df.schema).option(
            "recursiveFileLookup", "true"
        )
        all_exports_df = reader.parquet(self.watched("conversion_exports"))
        self.history.merge_each_export(
            contract_states(batch_df, self.settings),
            contract_states(all_exports_df, self.settings),
        )


class ContractLinkStream(StreamJob):
    """Links contracts to the leads they reference, regardless of arrival order, and retains unmatched contracts.

    A stream-stream join cannot emit unmatched rows immediately or update an existing link. Instead, the current
    leads and contracts are stored, and each micro-batch relinks the contracts affected by changes on either side.
    ``linked_at`` is the later of the lead and contract load timestamps.
    """

    @cached_property
    def table(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/table", ["conversion_id"])

    def writer(self) -> DataStreamWriter:
        combined_df = union_tables(
            with_literal_columns(self.arrivals(name), dataset=name)
            for name in ("raw_leads", "raw_conversions")
        )
        return self.each_batch(combined_df, self._relink)

    def result(self) -> DataFrame | None:
        return self.table.read()

    def _relink(self, batch_id: int, batch_df: DataFrame) -> None:
        leads, contracts = RecordStore(self.spark, self.root, self.settings).advance(
            batch_id,
            batch_df.filter("dataset = 'raw_leads'").select(*LEAD_COLUMNS, LOADED_AT),
            batch_df.filter("dataset = 'raw_conversions'").select(
                *CONVERSION_COLUMNS, LOADED_AT
            ),
        )
        updated_lead_contracts_df = contracts.having("lead_id", leads.written)
        affected_contracts_df = materialize(
            contracts.written.unionByName(updated_lead_contracts_df).distinct()
        )

        referenced_leads_df = leads.having(
            "lead_id", affected_contracts_df
        ).withColumnRenamed(LOADED_AT, "lead_loaded_at")
        linked_at = when(col("link") == MATCHED, greatest(LOADED_AT, "lead_loaded_at"))
        links_df = link_contracts(
            affected_contracts_df, referenced_leads_df, "lead_loaded_at"
        ).withColumn("linked_at", linked_at)
        self.table.upsert(batch_id, links_df.drop(LOADED_AT, "lead_loaded_at"))
