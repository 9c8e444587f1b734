"""Streaming jobs that consume ``raw_leads`` rows."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, to_date
from pyspark.sql.streaming import DataStreamWriter

from touchline.functions.dates import days_between, month_start
from touchline.operators.cleaning import fill_unknown
from touchline.operators.consensus import finalize_leads, fold_lead_copies
from touchline.operators.linking import PERSON_PRODUCT_KEYS
from touchline.operators.sessions import merge_intervals
from touchline.operators.skew import skew_safe_semi_join
from touchline.operators.staging import clean_leads
from touchline.schemas import LOADED_AT
from touchline.sources.batch_tables import KeyedTable
from touchline.sources.scratch import materialize
from touchline.streaming.job import StreamJob

# A row is on time if it is loaded no later than the day after the lead was created.
LATENESS_THRESHOLD_DAYS = 1


class _KeyedLeadStream(StreamJob):
    key: tuple[str, ...]
    bucket_by: str | None = None

    @cached_property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.root}/table", self.key, bucket_by=self.bucket_by
        )

    def cleaned(self) -> DataFrame:
        return clean_leads(self.arrivals("raw_leads"), self.settings)

    def upserting(self, aggregated_df: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts the aggregate rows updated by each micro-batch."""
        return self.each_batch(aggregated_df, self.table.upsert).outputMode("update")

    def result(self) -> DataFrame | None:
        return self.table.read()


class LeadMergeStream(_KeyedLeadStream):
    """Deduplicate leads into one consensus row per lead.

    A late-arriving duplicate may fill in a missing value or make a value permanently unknown.
    """

    key = ("lead_id",)

    def writer(self) -> DataStreamWriter:
        extra_aggs = count("*").alias("copies"), F.max(LOADED_AT).alias(
            "last_loaded_at"
        )
        return self.upserting(
            finalize_leads(fold_lead_copies(self.cleaned(), *extra_aggs))
        )


class MonthlyVolumeStream(_KeyedLeadStream):
    """Count total and late-arriving lead rows per month and channel."""

    key = ("lead_month", "source")

    def writer(self) -> DataStreamWriter:
        delay_days = days_between("created_at", to_date(LOADED_AT))
        dated_leads_df = fill_unknown(
            self.cleaned().filter("created_at IS NOT NULL"), ["source"]
        )
        volume_df = dated_leads_df.groupBy(
            month_start("created_at").alias("lead_month"), "source"
        ).agg(
            count("*").alias("lead_rows"),
            count_if(delay_days > LATENESS_THRESHOLD_DAYS).alias("late_rows"),
            F.max(delay_days).alias("max_delay_days"),
        )
        return self.upserting(volume_df)


class LeadSessionStream(_KeyedLeadStream):
    """Sessionize leads per person and vertical, including sessions that are still open.

    A late-arriving row may move a session's start earlier or merge two sessions. Spark's session windows
    cannot retract an emitted session, so each micro-batch is merged with the stored sessions for the same
    person and vertical.
    """

    key = (*PERSON_PRODUCT_KEYS, "first_date")
    bucket_by = "email"

    def writer(self) -> DataStreamWriter:
        leads_df = fill_unknown(
            self.cleaned().dropna(subset=["email", "created_at"]), ["vertical"]
        )
        intervals_df = leads_df.selectExpr(
            *PERSON_PRODUCT_KEYS,
            "created_at AS first_date",
            "created_at AS last_date",
            "1L AS lead_rows",
        )
        return self.each_batch(intervals_df, self._merge)

    def _merge(self, batch_id: int, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        stored_df = self.table.read(before=batch_id, near=batch_df)
        if stored_df is None:
            self.table.upsert(batch_id, self._sessions(batch_df))
        else:
            matched_df = materialize(
                skew_safe_semi_join(stored_df, batch_df, PERSON_PRODUCT_KEYS)
            )
            self.table.replace(
                batch_id, matched_df, self._sessions(matched_df.unionByName(batch_df))
            )

    def _sessions(self, intervals_df: DataFrame) -> DataFrame:
        return merge_intervals(
            intervals_df, PERSON_PRODUCT_KEYS, "lead_rows", self.settings.window_days
        )
