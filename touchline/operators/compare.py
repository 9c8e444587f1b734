"""Measuring how two editions of a keyed table differ."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, struct

from touchline.operators.skew import lookup


def table_changes(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per column outside the unique ``key``, its ``changed_values``, beside the added, removed and changed rows.

    Null equals only null, in keys and in values. Every column gets its row, even if nothing differs.
    """
    columns = [name for name in before.columns if name not in key]
    values = struct(*columns)
    paired = lookup(
        before.select(*key, values.alias("old")),
        after.select(*key, values.alias("new")),
        key,
        "full",
    )
    old, new = col("old"), col("new")
    changed = [
        count_if((old != new) & ~old[name].eqNullSafe(new[name])).alias(name)
        for name in columns
    ]
    rows = {
        "added": old.isNull(),
        "removed": new.isNull(),
        "changed": old != new,
        "unchanged": old == new,
    }
    counts = paired.agg(
        *changed, *(count_if(test).alias(f"{kind}_rows") for kind, test in rows.items())
    )
    of_table = [f"{kind}_rows" for kind in rows]
    by_column = counts.unpivot(of_table, columns, "column_name", "changed_values")
    return by_column.select("column_name", "changed_values", *of_table)
