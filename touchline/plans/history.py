"""Persisted SCD Type 2 contract history."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from touchline.functions.dates import utc_literal
from touchline.operators.history import (
    VERSION_ORDER,
    TRACKED_COLUMNS,
    mark_changes,
    with_valid_to,
)
from touchline.schemas import STAGED_CONVERSIONS_SCHEMA
from touchline.sources.files import HadoopFileSystem
from touchline.sources.scratch import materialize, scratch_scope
from touchline.sources.tables import collect_control_rows, read_parquet_dirs
from touchline.sources.versions import Version, VersionStore

# Partitions written by each merge: newly opened versions, and the tracked values of all contracts after the merge.
OPENED, CURRENT = "part=opened", "part=current"


class Export(NamedTuple):
    """A full export. Exports are applied in (``time``, ``delivery_id``) order; ``source`` is the storage location."""

    time: datetime
    delivery_id: int = 0
    source: str = ""


class ContractHistory:
    """SCD Type 2 history of each contract's status and premium.

    A merge compares its export against the current values only and writes the newly opened versions. A version
    ends where the next begins, so closing it requires no rewrite. Each merge references its parent: a late
    export branches from an earlier merge and replays the later exports in a single commit. ``tie_breakers`` are
    bigint columns in the contract states that order exports with the same timestamp.
    """

    def __init__(
        self, spark: SparkSession, root: str, tie_breakers: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.merges = VersionStore(spark, root)
        columns = [
            STAGED_CONVERSIONS_SCHEMA,
            "valid_from timestamp_ntz",
            *(f"{name} bigint" for name in tie_breakers),
        ]
        self.schema = ", ".join(columns)
        self._order = (*VERSION_ORDER, *tie_breakers)

    def merge(
        self,
        exports: Iterable[Export],
        load_states: Callable[[list[Export]], DataFrame],
    ) -> None:
        """Merge exports into the history in order, skipping those already merged.

        An export with a new ``source`` replaces the one with the same ``time`` and ``delivery_id``. ``load_states``
        returns the ``contract_states`` for these exports and for any later ones that must be replayed.
        """
        chain = self.chain()
        new_exports = set(exports).difference(*map(_get_merge_exports, chain))
        if not new_exports:
            return
        base_merges = [
            merge
            for merge in chain
            if max(_get_merge_exports(merge))[:2] < min(new_exports)[:2]
        ]
        replay_exports = [
            export
            for merge in chain[len(base_merges) :]
            for export in _get_merge_exports(merge)
        ]
        pending_exports = sorted(
            {export[:2]: export for export in [*replay_exports, *new_exports]}.values()
        )

        current = self._open(base_merges[-1:], CURRENT)
        flagged = mark_changes(
            current,
            load_states(pending_exports),
            "conversion_id",
            TRACKED_COLUMNS,
            self._order,
        )
        partition_expr = "explode(array(if(opens_version, 'opened', NULL), if(is_latest, 'current', NULL))) AS part"
        rows = flagged.selectExpr(
            "* EXCEPT (opens_version, is_latest)", partition_expr
        ).filter("part IS NOT NULL")
        draft_dir = self.merges.draft()
        rows.write.parquet(draft_dir, partitionBy="part")
        for partition in (OPENED, CURRENT):
            HadoopFileSystem(self.spark, draft_dir).make_folder(
                f"{draft_dir}/{partition}"
            )
        serialized_exports = [
            (time.isoformat(), *rest) for time, *rest in pending_exports
        ]
        self.merges.commit(
            draft_dir,
            builds_on=base_merges[-1].number if base_merges else None,
            exports=serialized_exports,
        )

    def merge_each_export(
        self, states: DataFrame, archive: DataFrame | None = None
    ) -> None:
        """Merge each export in a ``contract_states`` table in a separate commit.

        A late-arriving export requires replaying the later ones, which are read from ``archive`` (default:
        ``states``). If any of them is missing, the late export is rejected with a ``LookupError``.
        """
        with scratch_scope(self.spark):
            materialized = materialize(
                states.withColumn("day", to_date("valid_from")), partition_by="day"
            )

            def load_states(exports: list[Export]) -> DataFrame:
                time, *later_times = (utc_literal(export.time) for export in exports)
                new_states = materialized.filter(
                    (col("day") == to_date(time)) & (col("valid_from") == time)
                ).drop("day")
                if not later_times:
                    return new_states
                later_states = (states if archive is None else archive).filter(
                    col("valid_from").isin(later_times)
                )
                if missing := set(exports[1:]) - set(_collect_exports(later_states)):
                    raise LookupError(
                        f"the export of {exports[0].time} is late, and needs that of {min(missing).time}"
                    )
                return new_states.unionByName(later_states)

            for export in _collect_exports(materialized):
                self.merge([export], load_states)

    def read(self) -> DataFrame:
        """Return all contract versions with ``valid_from`` and ``valid_to``."""
        return with_valid_to(
            self._open(self.chain(), OPENED), "conversion_id", self._order
        )

    def chain(self, last_merge: int | None = None) -> list[Version]:
        """Return the merges that make up the history as of ``last_merge`` (default: the latest), oldest first."""
        chain = []
        merge_number = last_merge or max(self.merges.numbers(), default=None)
        while merge_number:
            chain.append(self.merges[merge_number])
            merge_number = chain[-1].notes["builds_on"]
        return chain[::-1]

    def _open(self, merges: Sequence[Version], partition: str) -> DataFrame:
        return read_parquet_dirs(
            self.spark, [f"{merge.folder}/{partition}" for merge in merges], self.schema
        )


def _get_merge_exports(merge: Version) -> list[Export]:
    return [
        Export(datetime.fromisoformat(time), *rest)
        for time, *rest in merge.notes["exports"]
    ]


def _collect_exports(states: DataFrame) -> list[Export]:
    return sorted(
        Export(time)
        for (time,) in collect_control_rows(
            states.select("valid_from").distinct(), "exports"
        )
    )
