"""Daily pipeline that loads a folder of CSV files and publishes the marts.

Each attempt to process a delivery has three idempotent steps, each committed once:

1. *prepare*: load the exports and validate each layer before building the next. Nothing is visible to readers yet.
2. *update history*: if staging passed validation, merge the staged contracts into the history as of their arrival.
3. *publish*: switch readers to the new marts, if they also passed validation and no newer marts are live.

A run that crashes at any point can therefore be resumed by rerunning it. Rerunning a delivery that was stopped by
failed checks or a missing file creates a new attempt. Deliveries are ordered by arrival time, not processing time.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from touchline.functions.dates import utc_literal
from touchline.functions.numbers import sum_amounts, total
from touchline.operators.linking import distinct_contracts
from touchline.operators.reshape import union_tables
from touchline.operators.staging import clean_conversions
from touchline.plans.baselines import KnownIssues
from touchline.plans.gate import QualityGate
from touchline.plans.history import ContractHistory, Export
from touchline.plans.ingest import MissingExportError, RawLayer
from touchline.plans.layers import Layers
from touchline.plans.refresh import LazyTables
from touchline.plans.steps import Result, RetryPolicy, run_concurrently
from touchline.plans.warehouse import Warehouse
from touchline.quality.assertions import Assertion
from touchline.quality.rules import Rule, with_baselines
from touchline.schemas import EXPORT_COLUMNS, RAW_CONVERSIONS_SCHEMA
from touchline.settings import DEFAULTS, Settings
from touchline.sources.landing import Delivery
from touchline.sources.scratch import scratch_scope
from touchline.sources.tables import read_parquet_dirs
from touchline.sources.versions import VersionStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunOutcome:
    """The result of one attempt to process a delivery.

    ``stopped_at`` is the stage that failed (``load``, ``raw``, ``staging`` or ``marts``) and ``reason`` explains why;
    both are None on success. ``raw`` and ``marts_folder`` hold the paths of any raw tables and marts that were built,
    so that rejected data can still be inspected. ``totals`` holds summary metrics for a successful attempt's marts.
    """

    stopped_at: str | None
    reason: str | None
    raw: dict[str, str] = field(default_factory=dict)
    marts_folder: str | None = None
    totals: dict[str, int | str] = field(default_factory=dict)


def log_failure(delivery: Delivery, message: str) -> None:
    log.error("the run of delivery %s failed: %s", delivery.delivery_id, message)


class DailyBuild:
    """Orchestrates the daily pipeline, with its state stored under ``root``. ``on_failure`` is the alerting hook.

    Rules without their own absolute baseline use the one stored by ``KnownIssues`` under ``root``, if any.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rules: Sequence[Rule],
        settings: Settings = DEFAULTS,
        retry: RetryPolicy = RetryPolicy(),
        on_failure: Callable[[Delivery, str], None] = log_failure,
        own_assertions: Mapping[str, Assertion] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.rules = with_baselines(rules, KnownIssues(spark, root).baselines())
        self.settings = settings
        self.retry = retry
        self.on_failure = on_failure
        self.own_assertions = own_assertions
        self.raw = RawLayer(spark, f"{root}/raw")
        self.warehouse = Warehouse(spark, root)
        self.history = ContractHistory(
            spark, self.warehouse.history_root, tie_breakers=["delivery_id"]
        )
        self._arrivals = VersionStore(spark, f"{root}/arrivals")

    def run(self, delivery: Delivery, hold: bool = False) -> RunOutcome:
        """Run or resume the pipeline for one delivery. If ``hold`` is set, stop just before publishing.

        A delivery keeps the arrival time registered on its first run.
        """
        delivery = self._registered(delivery)
        outcome = self._prepare(delivery)
        if not self._is_finished(delivery):
            if outcome.stopped_at in (None, "marts"):
                self._step(
                    delivery,
                    "history update",
                    partial(self._update_history, delivery, outcome),
                )
            if not hold:
                self._step(
                    delivery, "publication", partial(self._publish, delivery, outcome)
                )
        return outcome

    def catch_up(self, deliveries: Iterable[Delivery]) -> None:
        """Run all unfinished deliveries in arrival order. A delivery that fails validation does not block later ones."""
        for delivery, _ in self.prepare_backlog(deliveries):
            self.run(delivery)

    def rerun_stopped(self) -> list[Delivery]:
        """Retry every stopped delivery, newest first, and return those that are stopped again."""
        stopped = [
            delivery
            for delivery in self.deliveries()
            if self._is_finished(delivery) and self.outcome(delivery).stopped_at
        ]
        return [
            delivery
            for delivery, _ in self._prepare_all(stopped[::-1])
            if self.run(delivery).stopped_at
        ]

    def prepare_backlog(
        self, deliveries: Iterable[Delivery]
    ) -> Iterator[tuple[Delivery, RunOutcome]]:
        """Prepare unfinished deliveries concurrently and yield them with their outcomes in arrival order.

        Concurrency is safe because every delivery is a full export.
        """
        return self._prepare_all(
            sorted(
                self._registered(delivery)
                for delivery in deliveries
                if not self._is_finished(delivery)
            )
        )

    def deliveries(self) -> list[Delivery]:
        """Return every delivery that has been started, in arrival order."""
        return sorted(
            Delivery.from_notes(arrival.notes) for arrival in self._arrivals.all()
        )

    def prepared(self, delivery: Delivery) -> VersionStore:
        """Return the store of a delivery's attempts, numbered from 1, with outcomes, rule results and row counts."""
        return VersionStore(self.spark, f"{self.root}/prepared/{delivery.delivery_id}")

    def finished(self, delivery: Delivery) -> VersionStore:
        """Return the store of completed attempts, each with the ``release`` and history ``merge`` as of completion."""
        return VersionStore(self.spark, f"{self.root}/finished/{delivery.delivery_id}")

    def outcome(self, delivery: Delivery, attempt: int | None = None) -> RunOutcome:
        """Return the stored outcome of an attempt, defaulting to the latest."""
        attempts = self.prepared(delivery)
        return RunOutcome(**(attempts[attempt] if attempt else attempts.latest()).notes)

    def unused_marts(self, keep: int = 1) -> list[str]:
        """List the folders of rejected and superseded marts, excluding the ``keep`` releases before the live one.

        No job or log reads these folders. This method deletes nothing; remove them only when no run is in progress.
        """
        releases = self.warehouse.releases
        retained_releases = [
            releases[number] for number in releases.numbers()[-1 - max(keep, 0) :]
        ]
        pending = (
            delivery
            for delivery in self.deliveries()
            if self.prepared(delivery).numbers() and not self._is_finished(delivery)
        )
        pending_folders = {self.outcome(delivery).marts_folder for delivery in pending}
        return [
            folder
            for folder in releases.unused_folders(retained_releases)
            if folder not in pending_folders
        ]

    def _registered(self, delivery: Delivery) -> Delivery:
        first_arrival = self._arrivals.commit(
            self._arrivals.draft(), delivery.delivery_id, **delivery.notes
        )
        return replace(Delivery.from_notes(first_arrival.notes), folder=delivery.folder)

    def _is_finished(self, delivery: Delivery) -> bool:
        return self.prepared(delivery).next_number() - 1 in self.finished(delivery)

    def _prepare_all(
        self, deliveries: list[Delivery]
    ) -> Iterator[tuple[Delivery, RunOutcome]]:
        outcomes = run_concurrently(
            self.spark, [partial(self._prepare, delivery) for delivery in deliveries]
        )
        return zip(deliveries, outcomes, strict=True)

    def _prepare(self, delivery: Delivery) -> RunOutcome:
        """Load, validate and build a delivery, unless it already has a successful or unfinished attempt."""
        is_new = not self.prepared(delivery).numbers()
        if is_new or (
            self._is_finished(delivery) and self.outcome(delivery).stopped_at
        ):
            gate = QualityGate(
                self.spark, self.rules, self.settings.window_days, self.own_assertions
            )
            with scratch_scope(self.spark):
                outcome = self._build(delivery, gate)
            self._step(
                delivery, "audit", partial(self._record, delivery, gate, outcome)
            )
        return self.outcome(delivery)

    def _build(self, delivery: Delivery, gate: QualityGate) -> RunOutcome:
        load_results = run_concurrently(
            self.spark,
            [partial(self._load, delivery, export) for export in EXPORT_COLUMNS],
        )
        if load_errors := "; ".join(filter(None, load_results)):
            return RunOutcome("load", load_errors)

        raw_folders = self.raw.folders(delivery.delivery_id)
        tables = LazyTables(
            Layers.from_folders(self.spark, raw_folders, self.settings),
            self.warehouse.releases.draft,
        )
        for layer in ("raw", "staging", "marts"):
            if errors := self._step(
                delivery, f"{layer} check", partial(gate.check, layer, tables)
            ):
                return RunOutcome(layer, errors, raw_folders, tables.marts_folder)
        totals = self._step(
            delivery,
            "totals",
            partial(_compute_totals, tables["monthly_cohort_kpis"], gate.row_counts),
        )
        return RunOutcome(None, None, raw_folders, tables.marts_folder, totals)

    def _load(self, delivery: Delivery, export: str) -> str | None:
        """Load an export, returning an error message if it is unusable. A missing export is retried like any failure."""
        load_export = partial(
            self.raw.load, export, delivery.delivery_id, delivery.folder
        )
        try:
            errors = self._step(delivery, f"{export} load", load_export)
        except MissingExportError as error:
            return str(error)
        return f"the {export} export was rejected: {errors}" if errors else None

    def _record(
        self, delivery: Delivery, gate: QualityGate, outcome: RunOutcome
    ) -> None:
        attempts = self.prepared(delivery)
        audit_draft = attempts.draft()
        gate.store(audit_draft)
        attempts.commit(audit_draft, **asdict(outcome))

    def _update_history(self, delivery: Delivery, outcome: RunOutcome) -> None:
        def read_contract_snapshot(export: Export) -> DataFrame:
            cleaned_df = clean_conversions(
                read_parquet_dirs(self.spark, [export.source], RAW_CONVERSIONS_SCHEMA),
                self.settings,
            )
            metadata_columns = {
                "valid_from": utc_literal(export.time),
                "delivery_id": lit(export.delivery_id).cast("bigint"),
            }
            return distinct_contracts(cleaned_df).withColumns(metadata_columns)

        current_export = Export(
            delivery.arrived_at, delivery.delivery_id, outcome.raw["raw_conversions"]
        )
        self.history.merge(
            [current_export],
            lambda exports: union_tables(map(read_contract_snapshot, exports)),
        )

    def _publish(self, delivery: Delivery, outcome: RunOutcome) -> None:
        """Publish the marts or report the failure, then mark the attempt as finished.

        Older marts never replace newer ones: if a later delivery is already live, this one is only recorded.
        """
        live_release = self.warehouse.releases.latest()
        if outcome.stopped_at:
            self.on_failure(
                delivery, f"stopped at {outcome.stopped_at}: {outcome.reason}"
            )
        elif (
            live_release is None
            or "delivery_id" not in live_release.notes
            or Delivery.from_notes(live_release.notes) < delivery
        ):
            live_release = self.warehouse.publish(
                outcome.marts_folder,
                outcome.raw,
                self.settings,
                totals=outcome.totals,
                **delivery.notes,
            )
        state = {
            "release": live_release and live_release.number,
            "merge": max(self.history.merges.numbers(), default=None),
        }
        finished_attempts = self.finished(delivery)
        finished_attempts.commit(
            finished_attempts.draft(), self.prepared(delivery).numbers()[-1], **state
        )

    def _step(
        self, delivery: Delivery, name: str, step: Callable[[], Result]
    ) -> Result:
        """Run a step with retries. If it still fails, report it and leave the delivery unfinished."""
        try:
            return self.retry.run(
                f"the {name} of delivery {delivery.delivery_id}", step
            )
        except MissingExportError:
            raise
        except Exception as error:
            self.on_failure(delivery, f"the {name} failed: {error}")
            raise


def _compute_totals(
    monthly: DataFrame, row_counts: Mapping[str, int]
) -> dict[str, int | str]:
    conversions, active_premium = monthly.agg(
        total("conversions"), sum_amounts("active_premium")
    ).first()
    return {
        "leads": row_counts["lead_attribution"],
        "journeys": row_counts["customer_journeys"],
        "customers": row_counts["customer_lifecycle"],
        "conversions": conversions,
        "active_premium": str(active_premium),
    }
