"""Preview the effect of a settings change on candidate marts before publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.operators.compare import diff_tables
from touchline.operators.reshape import with_literal_columns, union_tables
from touchline.plans.layers import Layers
from touchline.plans.refresh import write_marts
from touchline.plans.warehouse import Warehouse
from touchline.schemas import MART_KEYS
from touchline.sources.versions import new_output


def review_change(
    candidate_layers: Layers, warehouse: Warehouse, candidates_dir: str
) -> DataFrame:
    """Build candidate marts as the latest output in ``candidates_dir`` and diff them against the published marts.

    Every setting affects the lead mart or its upstream tables, so all four marts are rebuilt. The warehouse is
    not modified.
    """
    published = warehouse.marts()
    with new_output(warehouse.spark, candidates_dir) as folder:
        candidates = write_marts(candidate_layers, folder)
    diffs = {
        name: diff_tables(published[name], candidates[name], key)
        for name, key in MART_KEYS.items()
    }
    return union_tables(
        with_literal_columns(table, dataset=name) for name, table in diffs.items()
    )
