"""Date parsing by value shape, and date arithmetic."""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    current_timezone,
    datediff,
    expr,
    lit,
    localtimestamp,
    trunc,
)

from touchline.functions.quoting import identifier, literal
from touchline.functions.text import shape_pattern

ISO_FORMAT = "yyyy-MM-dd"


def parse_date_by_shape(column: str, formats: Mapping[str, str]) -> Column:
    """Parse a trimmed string using the date format mapped to its value shape.

    Unknown shapes and invalid dates return null. There is no fallback format, because guessing could
    silently produce the wrong date.
    """
    column_sql = identifier(column)
    when_clauses = " ".join(
        f"WHEN {column_sql} RLIKE {literal(shape_pattern(shape))} THEN {_parse_date_sql(column_sql, date_format)}"
        for shape, date_format in formats.items()
    )
    return expr(f"CASE {when_clauses} END" if formats else "date(NULL)")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from ``start`` to ``end``, negative if ``end`` is earlier."""
    return datediff(end, start).cast("bigint")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def utc_literal(moment: datetime) -> Column:
    """Convert a naive UTC datetime to a ``timestamp_ntz`` literal, regardless of session or system time zone."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the query start time in UTC as ``timestamp_ntz``."""
    return convert_timezone(current_timezone(), lit("UTC"), localtimestamp())


def _parse_date_sql(column_sql: str, date_format: str) -> str:
    """Build the SQL expression that parses a date in the given format.

    Formats that only reorder year, month and day are rearranged and cast, at half the cost of a formatter.
    That path rejects the placeholder year 0, which Spark accepts although it is not a valid calendar year.
    """
    fields = ISO_FORMAT.split("-")
    if sorted(re.split("[-./]", date_format)) != sorted(fields):
        return f"try_to_date({column_sql}, {literal(date_format)})"
    year, month, day = (
        f"substr({column_sql}, {date_format.index(field) + 1}, {len(field)})"
        for field in fields
    )
    iso_date_sql = (
        column_sql
        if date_format == ISO_FORMAT
        else f"concat_ws('-', {year}, {month}, {day})"
    )
    return f"if({year} = '0000', NULL, try_cast({iso_date_sql} AS date))"
