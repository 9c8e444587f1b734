"""Column-level data quality checks. Each ``check_`` function returns the violations, so an empty result is a pass.

Nulls pass every check except ``check_not_null``. To check a subset of rows, filter the DataFrame first.
"""

from __future__ import annotations

from collections.abc import Sequence
from numbers import Number

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, greatest, lit
from pyspark.sql.types import NumericType

from touchline.functions.numbers import parse_amount, parse_double
from touchline.functions.quoting import identifier, literal
from touchline.functions.text import has_shape, non_blank, trim_padding, value_shape
from touchline.operators.skew import skew_safe_join


def is_not_accepted(column: str, values: Sequence[str]) -> Column:
    condition = (
        f"NOT IN ({', '.join(map(literal, values))})" if values else "IS NOT NULL"
    )
    return expr(f"string({identifier(column)}) {condition}")


def is_out_of_range(
    df: DataFrame, column: str, low: object = None, high: object = None
) -> Column:
    """Flag values outside the bounds. With numeric bounds, non-numeric columns are parsed and unparseable values pass."""
    value = col(column)
    if isinstance(high if low is None else low, Number) and not isinstance(
        df.schema[column].dataType, NumericType
    ):
        value = parse_double(trim_padding(column))
    return (value < lit(low)) | (value > lit(high))


def exceeds_last_column(columns: Sequence[str]) -> Column:
    return greatest(*columns, columns[-1]) > col(columns[-1])


def has_unexpected_shape(column: str, shapes: Sequence[str]) -> Column:
    return ~has_shape(non_blank(column), *shapes)


def is_unparseable_amount(column: str) -> Column:
    return non_blank(column).isNotNull() & parse_amount(trim_padding(column)).isNull()


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where the column is null."""
    return df.filter(col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return one row per duplicated value, with its ``row_count``."""
    return check_unique_combination(df.filter(col(column).isNotNull()), [column])


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per duplicated composite key, with its ``row_count``. Nulls in the key compare as equal."""
    return (
        df.groupBy(*columns).agg(count("*").alias("row_count")).filter("row_count > 1")
    )


def check_accepted_values(
    df: DataFrame, column: str, values: Sequence[str]
) -> DataFrame:
    """Return one row per distinct value not in ``values``, with its ``row_count``."""
    return (
        df.filter(is_not_accepted(column, values))
        .groupBy(column)
        .agg(count("*").alias("row_count"))
    )


def check_relationship(
    child_df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return the child rows whose foreign key has no match in the parent table."""
    parent_keys = parent_df.select(col(parent_column).alias(column)).distinct()
    return skew_safe_join(
        child_df.filter(col(column).isNotNull()), parent_keys, [column], "anti"
    )


def check_range(
    df: DataFrame, column: str, low: object = None, high: object = None
) -> DataFrame:
    """Return the rows outside the inclusive bounds. Either bound may be omitted."""
    return df.filter(is_out_of_range(df, column, low, high))


def check_expression(df: DataFrame, predicate: str) -> DataFrame:
    """Return the rows for which a SQL predicate is false."""
    return df.filter(~expr(predicate))


def check_shape(df: DataFrame, column: str, shapes: Sequence[str]) -> DataFrame:
    """Return the rows whose trimmed text matches no format in ``shapes``, with the actual ``shape``. Blanks pass."""
    return df.filter(has_unexpected_shape(column, shapes)).withColumn(
        "shape", value_shape(trim_padding(column))
    )


def check_parses_as_decimal(df: DataFrame, column: str) -> DataFrame:
    """Return the rows whose text staging cannot parse as an amount, with its ``shape``. Blanks pass."""
    return df.filter(is_unparseable_amount(column)).withColumn(
        "shape", value_shape(trim_padding(column))
    )
