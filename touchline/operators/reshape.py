"""Helpers for unioning, combining and ranking small DataFrames."""

from __future__ import annotations

import functools
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, row_number


def union_tables(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine one-row aggregates with different column names into one row, without a join."""
    unioned = union_tables(aggregates)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def with_literal_columns(df: DataFrame, **literals: object) -> DataFrame:
    """Prepend literal columns to a DataFrame."""
    return df.select(*(lit(value).alias(name) for name, value in literals.items()), "*")


def top_rows(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``n`` rows with their rank in ``place``. Each task keeps only its local top ``n``."""
    top_n = df.orderBy(*order_by).limit(n)
    return top_n.select(
        row_number().over(Window.orderBy(*order_by)).cast("bigint").alias("place"), "*"
    )
