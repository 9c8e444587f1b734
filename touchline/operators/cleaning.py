"""Cleaning transformations for string-typed tables, parameterized by column name to work on any export."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower

from touchline.functions.dates import parse_date_by_shape
from touchline.functions.numbers import parse_amount, parse_id_strict
from touchline.functions.ordering import nulls_last_key
from touchline.functions.text import display_shape, non_blank, trim_padding, value_shape
from touchline.settings import UNKNOWN


def trim_blank_to_null(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim padding and convert empty strings to null. Run this before casting or parsing."""
    return table.withColumns({name: non_blank(name) for name in columns})


def cast_ids(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast trimmed IDs to 64-bit integers. A malformed ID fails the job, since it would break joins."""
    return table.withColumns({name: parse_id_strict(name) for name in columns})


def normalize_email(table: DataFrame, column: str = "email") -> DataFrame:
    """Trim and lowercase emails for use as the customer key, without validating them."""
    return table.withColumn(column, lower(non_blank(column)))


def canonicalize_values(
    table: DataFrame, column: str, synonyms: Mapping[str, str]
) -> DataFrame:
    """Trim, lowercase and replace known synonyms. Unmapped values are kept so data quality checks can report them."""
    return table.withColumn(column, lower(trim_padding(column))).replace(
        dict(synonyms), subset=[column]
    )


def with_value_shape(table: DataFrame, column: str, display: bool = False) -> DataFrame:
    """Add a ``shape`` column with the format pattern of each value."""
    return table.withColumn(
        "shape", display_shape(column) if display else value_shape(column)
    )


def parse_dates_by_shape(
    table: DataFrame, column: str, formats: Mapping[str, str]
) -> DataFrame:
    """Parse trimmed dates using the format for their shape. Unrecognized shapes and invalid dates become null."""
    return table.withColumn(column, parse_date_by_shape(column, formats))


def parse_amounts(table: DataFrame, column: str) -> DataFrame:
    """Parse trimmed amounts with a decimal point or comma. Unparseable values become null, never 0."""
    return table.withColumn(column, parse_amount(col(column)))


def drop_exact_duplicates(table: DataFrame, ignoring: Sequence[str] = ()) -> DataFrame:
    """Drop the ``ignoring`` columns, such as a load timestamp, then remove duplicate rows."""
    return table.drop(*ignoring).distinct()


def deduplicate_by_key(
    table: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregated: Column
) -> DataFrame:
    """Keep the first row per key, sorted by ``order`` ascending with nulls last.

    The remaining columns break ties, so the result is independent of input order. Columns named
    in ``aggregated`` are instead aggregated over all rows with that key.
    """
    sort_columns = [
        *order,
        *(name for name in table.columns if name not in (*keys, *order, *aggregated)),
    ]
    first_rows = table.groupBy(*keys).agg(
        F.min(nulls_last_key(*sort_columns)).alias("_first"),
        *(value.alias(name) for name, value in aggregated.items()),
    )
    return first_rows.select(
        *(f"_first.{name}" if name in sort_columns else name for name in table.columns)
    )


def fill_unknown(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill null dimensions with ``UNKNOWN`` so that totals by dimension still reconcile."""
    return table.fillna(UNKNOWN, list(columns))
