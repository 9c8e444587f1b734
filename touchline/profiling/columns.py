"""Format-agnostic profiling of string columns. Each profile takes a mapping of table names to DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    lower,
    struct,
    when,
)

from touchline.functions.numbers import ratio, total
from touchline.functions.text import non_blank, trim_padding
from touchline.operators.cleaning import with_value_shape
from touchline.operators.reshape import with_literal_columns, union_tables
from touchline.operators.skew import preaggregate_hot_keys, skew_safe_join
from touchline.sources.scratch import materialize
from touchline.sources.tables import Tables, create_control_table

MISSING_CATEGORY = "(missing)"
_COLUMN_KEYS = ("dataset", "column_name")
_VALUES_PER_TASK = 500_000


def table_overview(tables: Tables) -> DataFrame:
    """Return the row count, column count and column types of each table."""
    return union_tables(
        with_literal_columns(
            df.agg(count("*").alias("row_count")),
            dataset=name,
            column_count=len(df.columns),
            column_types=", ".join(f"{column} {dtype}" for column, dtype in df.dtypes),
        ).selectExpr(
            "dataset",
            "row_count",
            "bigint(column_count) AS column_count",
            "column_types",
        )
        for name, df in tables.items()
    )


def missing_share(tables: Tables) -> DataFrame:
    """Return the count and share of null or blank values per column. Shuffles only counts, not values."""
    presence_counts = value_counts(
        tables, lambda column: when(non_blank(column).isNotNull(), "present")
    )
    return _summarize_columns(tables, presence_counts).drop("distinct_values")


def column_overview(tables: Tables) -> DataFrame:
    """Return the ``missing_share`` metrics plus the exact distinct count of trimmed values."""
    return _summarize_columns(tables, value_counts(tables, non_blank))


def shape_profile(tables: Tables) -> DataFrame:
    """Count the shapes of each column's raw values, with an example of each, and flag columns with mixed shapes."""
    return count_shapes(
        _unpivot_tables(tables, lambda column: coalesce(column, lit(""))), _COLUMN_KEYS
    ).drop("share")


def count_shapes(df: DataFrame, column_keys: Sequence[str]) -> DataFrame:
    """Compute ``row_count``, ``example``, ``share`` and ``is_mixed`` per column and ``value`` shape.

    Shapes are computed map-side, so each task shuffles one row per shape instead of the individual values.
    """
    shape_counts = materialize(
        with_value_shape(df, "value", display=True)
        .groupBy(*column_keys, "shape")
        .agg(count("*").alias("row_count"), F.min("value").alias("example"))
    )
    column_totals = shape_counts.groupBy(*column_keys).agg(
        F.sum("row_count").alias("share"), (count("*") > 1).alias("is_mixed")
    )
    return skew_safe_join(shape_counts, column_totals, column_keys).withColumn(
        "share", ratio("row_count", "share")
    )


def categorical_value_counts(tables: Tables, max_categories: int = 20) -> DataFrame:
    """Count the trimmed values of every column with at most ``max_categories`` distinct values.

    An approximate first pass excludes high-cardinality columns, so ids and addresses are never
    shuffled. The remaining columns are counted exactly.
    """
    estimates = union_tables(
        df.agg(
            *(
                approx_count_distinct(non_blank(column)).alias(column)
                for column in df.columns
            )
        )
        .unpivot([], df.columns, "column_name", "estimate")
        .withColumn("dataset", lit(name))
        for name, df in tables.items()
    )
    # The HyperLogLog sketch can undercount but barely overcounts, so twice the limit is a safe margin.
    high_cardinality_columns = estimates.filter(
        col("estimate") > 2 * max_categories
    ).collect()
    candidates = {
        name: df.drop(
            *(
                row.column_name
                for row in high_cardinality_columns
                if row.dataset == name
            )
        )
        for name, df in tables.items()
    }
    return (
        value_counts(candidates, non_blank)
        .withColumn(
            "categories", count("value").over(Window.partitionBy(*_COLUMN_KEYS))
        )
        .filter(col("categories") <= max_categories)
        .groupBy(
            *_COLUMN_KEYS, coalesce("value", lit(MISSING_CATEGORY)).alias("category")
        )
        .agg(F.sum("row_count").alias("row_count"))
    )


def normalization_funnel(tables: Tables, column: str = "email") -> DataFrame:
    """Count a column's distinct values across all tables after each normalization step, treating null as empty.

    Values that normalize to the same string share a partition, so one sort gives the distinct counts for every step.
    The partition count scales with the input to keep per-task memory bounded.
    """
    raw_values = union_tables(
        df.select(coalesce(column, lit("")).alias("raw")) for df in tables.values()
    )
    num_partitions = max(
        raw_values.count() // _VALUES_PER_TASK,
        raw_values.sparkSession.sparkContext.defaultParallelism,
    )
    preaggregated = preaggregate_hot_keys(
        raw_values, "raw", lambda hot_rows: hot_rows.distinct()
    )
    partitioned = preaggregated.withColumn(
        "family", F.hash(lower(trim_padding("raw")))
    ).repartition(num_partitions, "family")
    normalized = partitioned.withColumn("trimmed", trim_padding("raw")).withColumn(
        "trimmed + lower-case", lower("trimmed")
    )

    step_columns = normalized.drop("family").columns
    window = Window.partitionBy("family").orderBy(*reversed(step_columns))
    distinct_flags = normalized.select(
        *(
            (~lag(name).over(window).eqNullSafe(col(name))).alias(name)
            for name in step_columns
        )
    )
    counts = distinct_flags.agg(*(count_if(name).alias(name) for name in step_columns))
    return counts.unpivot([], step_columns, "step", "distinct_addresses")


def value_counts(tables: Tables, transform: Callable[[str], Column]) -> DataFrame:
    """Count the occurrences of each ``value`` per column, including null, after applying ``transform``."""
    return (
        _unpivot_tables(tables, transform)
        .groupBy(*_COLUMN_KEYS, "value")
        .agg(count("*").alias("row_count"))
    )


def _unpivot_tables(tables: Tables, transform: Callable[[str], Column]) -> DataFrame:
    cell_schema = "struct<column_name: string, value: string>"
    return union_tables(
        df.select(
            lit(name).alias("dataset"),
            inline(
                array(*(struct(lit(c), transform(c)) for c in df.columns)).cast(
                    f"array<{cell_schema}>"
                )
            ),
        )
        for name, df in tables.items()
    )


def _summarize_columns(tables: Tables, counts: DataFrame) -> DataFrame:
    zero_counts = create_control_table(
        counts.sparkSession,
        [
            (name, column, None, 0)
            for name, df in tables.items()
            for column in df.columns
        ],
        "dataset string, column_name string, value string, row_count bigint",
    )
    row_count = F.sum("row_count")
    missing_count = total(when(col("value").isNull(), col("row_count")))
    return (
        counts.unionByName(zero_counts)
        .groupBy(*_COLUMN_KEYS)
        .agg(
            row_count.alias("row_count"),
            missing_count.alias("missing"),
            ratio(missing_count, row_count).alias("missing_share"),
            (missing_count > 0).alias("has_gaps"),
            count("value").alias("distinct_values"),
        )
    )
