"""ID and amount parsing, and rate calculations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    nullif,
    replace,
    sqrt,
    try_divide,
    when,
)

from touchline.functions.quoting import identifier, literal

AMOUNT_TYPE = "decimal(12,2)"
AMOUNT_TOTAL_TYPE = "decimal(38,2)"

# A cast alone would also accept tabs, non-ASCII digits and strings such as NaN.
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_malformed_id(text: Column) -> Column:
    """Check whether a trimmed string is non-null but not a valid 64-bit integer."""
    return text.isNotNull() & (
        ~text.rlike(_INTEGER_PATTERN) | text.try_cast("bigint").isNull()
    )


def parse_id_strict(column: str) -> Column:
    """Parse a trimmed string as a 64-bit ID. Nulls are preserved; malformed values fail the job."""
    column_sql = identifier(column)
    parse_sql = f"if({column_sql} RLIKE {literal(_INTEGER_PATTERN)}, try_cast({column_sql} AS bigint), NULL)"
    error_sql = f"raise_error({literal(f'malformed {column}: ')} || {column_sql})"
    return expr(f"coalesce({parse_sql}, if({column_sql} IS NULL, NULL, {error_sql}))")


def parse_double(text: Column) -> Column:
    """Parse a trimmed decimal-point string of any magnitude as a double. Return null if malformed."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_plain_amount(text: Column) -> Column:
    """Parse a trimmed decimal-point string and round it to cents. Return null if malformed or out of range."""
    # Handle extreme magnitudes first, because rounding a decimal with a huge exponent takes minutes.
    magnitude = F.abs(text.try_cast("double"))
    rounded = when(magnitude < 0.001, lit(0).cast(AMOUNT_TYPE)).when(
        magnitude < 1e11, text.try_cast(AMOUNT_TYPE)
    )
    return when(text.rlike(_DECIMAL_PATTERN), rounded)


def parse_amount(text: Column) -> Column:
    """Like ``parse_plain_amount``, but also accept a decimal comma: ``2,415`` is 2.42 and ``1.480,25`` is null."""
    return parse_plain_amount(replace(text, lit(","), lit(".")))


def total(count: Column | str) -> Column:
    """Sum counts, returning 0 if there are none."""
    return coalesce(F.sum(count), lit(0))


def sum_amounts(amount: Column | str) -> Column:
    """Sum amounts, returning 0 if there are none."""
    return total(amount).cast(AMOUNT_TOTAL_TYPE)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null where ``denominator`` is 0."""
    return try_divide(_to_double(numerator), _to_double(denominator))


def percent(
    numerator: Column | str, denominator: Column | str, decimals: int | None = 1
) -> Column:
    """Return ``100 * numerator / denominator``, rounded half away from zero unless ``decimals`` is None.

    Multiplying first leaves only one inexact operation, so an exact tie such as 6.25 is rounded correctly.
    """
    percentage = ratio(_to_column(numerator) * 100, denominator)
    return percentage if decimals is None else F.round(percentage, decimals)


def wilson_bounds(
    successes: Column | str, trials: Column | str, z: float = 1.96
) -> tuple[Column, Column]:
    """Return the Wilson score interval as percentages with one decimal, or nulls if there are no trials."""
    k = _to_double(successes)
    n = nullif(_to_double(trials), lit(0.0))
    centre = k + z * z / 2
    margin = z * sqrt(k * (n - k) / n + z * z / 4)
    return percent(centre - margin, n + z * z), percent(centre + margin, n + z * z)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _to_double(value: Column | str) -> Column:
    return _to_column(value).cast("double")
