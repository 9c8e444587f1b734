"""Slowly changing dimension (SCD) Type 2 history, built from successive full exports.

Every window is partitioned by record key, and each key has at most one version per export.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from touchline.operators.linking import distinct_contracts
from touchline.operators.staging import clean_conversions
from touchline.schemas import LOADED_AT
from touchline.settings import DEFAULTS, Settings
from touchline.sources.tables import collect_control_rows, create_control_table

# A contract gets a new version when one of these columns changes.
TRACKED_COLUMNS = ("status", "premium")
VERSION_ORDER = ("valid_from",)


def contract_states(exports: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one cleaned row per raw export and contract, with the export timestamp as ``valid_from``."""
    states = distinct_contracts(
        clean_conversions(exports, settings), within=[LOADED_AT]
    )
    return states.withColumnRenamed(LOADED_AT, "valid_from")


def export_calendar(exports: DataFrame) -> DataFrame:
    """Return one row per raw export, with its timestamp as ``valid_from`` and the next one as ``next_export``."""
    export_times = sorted(
        time
        for (time,) in collect_control_rows(
            exports.select(LOADED_AT).distinct(), "exports"
        )
    )
    schema = "valid_from timestamp_ntz, next_export timestamp_ntz"
    return create_control_table(
        exports.sparkSession, itertools.pairwise([*export_times, None]), schema
    )


def mark_changes(
    history: DataFrame | None,
    states: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    order: Sequence[str] = VERSION_ORDER,
) -> DataFrame:
    """Union ``history`` with new ``states``, adding ``opens_version`` and ``is_latest`` (last row per key) flags.

    A new state opens a version if it is the first for its key or a tracked column has changed. ``states`` may span
    several exports, but none may predate ``history``. A key missing from an export keeps its current version.
    """
    rows = states.withColumn("_is_new", lit(True))
    if history is not None:
        existing_rows = history.select(
            key, *tracked_columns, *order, lit(False).alias("_is_new")
        )
        rows = rows.unionByName(existing_rows, allowMissingColumns=True)
    tracked_values = struct(*tracked_columns)
    version_window = Window.partitionBy(key).orderBy(*order, "_is_new")
    opens_version = col("_is_new") & ~lag(tracked_values).over(
        version_window
    ).eqNullSafe(tracked_values)
    is_latest = lead("_is_new").over(version_window).isNull()
    return rows.select(
        *states.columns,
        opens_version.alias("opens_version"),
        is_latest.alias("is_latest"),
    )


def with_valid_to(
    versions: DataFrame, key: str, order: Sequence[str] = VERSION_ORDER
) -> DataFrame:
    """Set ``valid_to`` to the next version's ``valid_from``, or null for the current version."""
    return versions.withColumn(
        "valid_to", lead("valid_from").over(Window.partitionBy(key).orderBy(*order))
    )


def snapshot_scd2(
    history: DataFrame | None,
    states: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Merge new full exports, timestamped by ``valid_from``, into the SCD Type 2 history of any keyed table."""
    new_versions = (
        mark_changes(history, states, key, tracked_columns)
        .filter("opens_version")
        .select(*states.columns)
    )
    return with_valid_to(
        (
            new_versions
            if history is None
            else history.drop("valid_to").unionByName(new_versions)
        ),
        key,
    )


def contract_history(states: DataFrame) -> DataFrame:
    """Build the full history of all contracts from ``contract_states`` in one pass."""
    return snapshot_scd2(None, states, "conversion_id", TRACKED_COLUMNS)


def contract_export_changes(states: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build a change feed of new, changed, missing and returned contracts between consecutive exports.

    ``calendar`` is the output of ``export_calendar``, which is size-checked and therefore safe to broadcast.
    It also includes exports that contain no contracts.
    """
    contract_window = Window.partitionBy("conversion_id").orderBy("valid_from")
    states_with_calendar = states.withColumn("now", struct(*TRACKED_COLUMNS)).join(
        broadcast(calendar), "valid_from"
    )
    transitions = states_with_calendar.withColumns(
        {
            "before": lag("now").over(contract_window),
            "in_previous": lag("next_export")
            .over(contract_window)
            .eqNullSafe(col("valid_from")),
            "vanishes": ~lead("valid_from")
            .over(contract_window)
            .eqNullSafe(col("next_export")),
        }
    )
    change_kind = (
        when(col("before").isNull(), "new")
        .when(~col("in_previous"), "returned")
        .when(col("before") != col("now"), "changed")
    )
    changes = array(
        _change_struct(
            "valid_from",
            change_kind,
            when(col("in_previous"), col("before")),
            col("now"),
        ),
        _change_struct(
            "next_export", when(col("vanishes"), "missing"), col("now"), lit(None)
        ),
    )
    value_exprs = [
        f"{side}.{name} AS {side}_{name}"
        for name in TRACKED_COLUMNS
        for side in ("old", "new")
    ]
    change_feed = transitions.select("conversion_id", inline(changes)).filter(
        "change_kind IS NOT NULL"
    )
    return change_feed.selectExpr(
        "exported_at", "conversion_id", "change_kind", *value_exprs
    )


def _change_struct(time_column: str, kind: Column, old: Column, new: Column) -> Column:
    return struct(
        col(time_column).alias("exported_at"),
        kind.alias("change_kind"),
        old.alias("old"),
        new.alias("new"),
    )
