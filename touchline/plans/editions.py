"""Point-in-time snapshots (editions) of the monthly mart as of each past month end."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, last_day

from touchline.functions.dates import utc_literal
from touchline.operators import cohorts, staging
from touchline.operators.editions import EDITIONS_PER_PASS, cohort_totals_by_edition
from touchline.operators.reshape import union_tables
from touchline.plans.layers import Layers
from touchline.plans.steps import run_concurrently
from touchline.schemas import LOADED_AT, MART_SCHEMAS
from touchline.sources.scratch import materialize, scratch_scope, store
from touchline.sources.tables import collect_control_rows
from touchline.sources.versions import VersionStore, new_output, read_table_versions

_TABLE = "monthly_cohort_kpis"


class CohortEditions:
    """Stores one edition per month end under ``root``, keyed by its ``as_of`` date."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def backfill(self, layers: Layers, since: date = date.min) -> list[date]:
        """Build or replace the edition for every month with loaded data, and return all month-end dates.

        Editions share a single scan, and each includes only the rows loaded on or before its ``as_of`` date.
        A monthly job passes ``since`` to build only the new edition.
        """
        months = union_tables(
            table.select(last_day(LOADED_AT))
            for table in (layers.raw_leads, layers.raw_conversions)
        )
        month_ends = sorted(
            day for (day,) in collect_control_rows(months.distinct(), "months")
        )
        for batch in batched(
            (day for day in month_ends if day >= since), EDITIONS_PER_PASS
        ):
            with scratch_scope(self.spark):
                self._build(layers, batch)
        return month_ends

    def read(self, as_of_dates: Sequence[date]) -> DataFrame:
        """Read the editions for the given dates, adding an ``as_of`` column."""
        editions = {
            (day - date(1970, 1, 1)).days: self._builds(day).latest()
            for day in as_of_dates
        }
        df = read_table_versions(
            self.spark, editions, _TABLE, MART_SCHEMAS[_TABLE], "as_of"
        )
        return df.withColumn("as_of", date_from_unix_date("as_of"))

    def _build(self, layers: Layers, as_of_dates: Sequence[date]) -> None:
        leads = staging.clean_leads(layers.raw_leads, layers.settings)
        contracts = staging.clean_conversions(layers.raw_conversions, layers.settings)
        cleaned = run_concurrently(
            self.spark, [partial(materialize, table) for table in (leads, contracts)]
        )
        cutoffs = [
            utc_literal(datetime.combine(as_of, time.max)) for as_of in as_of_dates
        ]
        totals = materialize(
            cohort_totals_by_edition(*cleaned, cutoffs, layers.window_days)
        )

        def write_edition(edition: int, as_of: date) -> None:
            kpis = cohorts.cohort_kpis(
                totals.filter(col("edition") == edition), layers.window_days
            )
            with new_output(self.spark, self._builds(as_of).root) as folder:
                store(kpis, f"{folder}/{_TABLE}")

        list(
            run_concurrently(
                self.spark,
                [
                    partial(write_edition, *edition)
                    for edition in enumerate(as_of_dates)
                ],
            )
        )

    def _builds(self, as_of: date) -> VersionStore:
        return VersionStore(self.spark, f"{self.root}/{as_of.isoformat()}")
