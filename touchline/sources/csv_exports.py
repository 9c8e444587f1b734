"""Strict parsing of CSV exports into explicitly declared string columns.

CSV dialect: fields are comma-delimited and optionally double-quoted. Quotes are escaped by doubling, and
backslash escapes are not supported. Quoted fields may contain commas and line breaks.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, raise_error, size, when

from touchline.functions.dates import utc_now
from touchline.functions.quoting import identifier, literal
from touchline.schemas import LOADED_AT
from touchline.sources.csv_records import FIELD_PATTERN, read_records
from touchline.sources.scratch import materialize


def ingest_csv(
    spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Read an export as strings with a load timestamp. Empty fields become null; an invalid record fails the job."""
    parsed_df = parse_export(read_records(spark, paths), columns)
    raise_error_expr = raise_error(concat_ws(": ", "problem", "file", "record"))
    return parsed_df.filter(
        when(col("problem").isNull(), True).otherwise(raise_error_expr)
    ).select(*columns, LOADED_AT)


def read_raw_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read CSVs of unknown schema for profiling, returning each record's ``file``, header ``names`` and ``values``.

    Values are not trimmed, cast or converted to null, and malformed input never fails the job. ``problem`` flags
    records that cannot be mapped to their header, as well as headers with invalid quoting, which get their own row.
    """
    fields = expr(f"transform({_fields_sql()}, field -> {_unquoted_sql('field')})")
    values = when(
        col("record").rlike(rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"), fields
    ).alias("values")
    records_df = materialize(
        read_records(spark, paths).select("file", "is_header", values)
    )
    headers_df = materialize(
        records_df.filter("is_header").selectExpr("file", "values AS names")
    )
    error_reason = (
        when(
            col("names").isNull(),
            expr("if(is_header, 'broken header', 'below a broken header')"),
        )
        .when(col("values").isNull(), "broken quoting")
        .when(size("values") != size("names"), "wrong number of fields")
    )
    validated_df = records_df.join(headers_df, "file").withColumn(
        "problem", error_reason
    )
    return validated_df.filter("NOT is_header OR problem IS NOT NULL").select(
        "file", "names", "values", "problem"
    )


def parse_export(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse data records into string ``columns`` with a load timestamp, retaining invalid records.

    ``problem``, ``file`` and the raw ``record`` are populated only for invalid records.
    """
    validated_df = records_df.withColumn("problem", get_record_error(columns)).filter(
        "NOT is_header OR problem IS NOT NULL"
    )
    is_valid_data = col("problem").isNull() & ~col("is_header")
    return with_fields(validated_df, columns).select(
        *(when(is_valid_data, col(name)).alias(name) for name in columns),
        utc_now().alias(LOADED_AT),
        "problem",
        *(when(~is_valid_data, col(name)).alias(name) for name in ("file", "record")),
    )


def get_record_error(columns: Sequence[str]) -> Column:
    """Return a record's validation error given the expected ``columns``, or null if the record is valid."""
    header_pattern = ",".join(
        f'(?:{re.escape(name)}|"{re.escape(name)}")' for name in columns
    )
    record_pattern = ",".join([FIELD_PATTERN] * len(columns))
    header_error = when(
        ~col("record").rlike(rf"\A{header_pattern}\z"), "unexpected header"
    )
    record_error = when(
        ~col("record").rlike(rf"\A{record_pattern}\z"), "malformed record"
    )
    return when(col("is_header"), header_error).otherwise(record_error)


def with_fields(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add one column per field, unquoted but otherwise unchanged. Empty fields, quoted or not, become null."""
    split_df = records_df.withColumn("_fields", expr(_fields_sql()))
    raw_fields_df = split_df.withColumns(
        {name: expr(f"get(_fields, {index})") for index, name in enumerate(columns)}
    )
    unquoted_cols = {
        name: expr(f"nullif({_unquoted_sql(identifier(name))}, '')") for name in columns
    }
    return raw_fields_df.withColumns(unquoted_cols).drop("_fields")


def _fields_sql() -> str:
    quote_aware_split = (
        f"regexp_extract_all(record || ',', {literal(f'({FIELD_PATTERN}),')}, 1)"
    )
    return f"""if(contains(record, '"'), {quote_aware_split}, split(record, ','))"""


def _unquoted_sql(field: str) -> str:
    return f"""if(startswith({field}, '"'), replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""
