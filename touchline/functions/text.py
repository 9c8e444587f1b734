"""String trimming, value shapes and email address parsing."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    substr,
    substring_index,
    when,
)

from touchline.functions.quoting import identifier

# Only spaces and no-break spaces count as padding. Tabs and line breaks are preserved.
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
PADDING = " " + NO_BREAK_SPACE

# Maps each value shape symbol to the regex it represents.
SHAPE_SYMBOLS = {"9": "[0-9]", "A": "[A-Z]++", "a": "[a-z]++"}


def trim_padding(column: str) -> Column:
    """Remove leading and trailing padding."""
    return expr(_trim_padding_sql(column))


def non_blank(column: str) -> Column:
    """Return the trimmed string, or null if it is empty."""
    return expr(f"nullif({_trim_padding_sql(column)}, '')")


def value_shape(text: Column | str) -> Column:
    """Return the format mask of a string: ``Wien 1010`` has the shape ``Aa 9999``."""
    for symbol, pattern in SHAPE_SYMBOLS.items():
        text = regexp_replace(text, pattern, symbol)
    return text


def display_shape(text: Column | str) -> Column:
    """Return the value shape for display, with visible markers for spaces and empty strings."""
    visible_shape = replace(value_shape(text), lit(" "), lit("\N{OPEN BOX}"))
    return when(octet_length(text) > 0, visible_shape).otherwise("(empty)")


def shape_pattern(*shapes: str) -> str:
    """Build a regex that matches exactly the strings with one of the given shapes."""
    alternatives = (
        "".join(SHAPE_SYMBOLS.get(symbol, re.escape(symbol)) for symbol in shape)
        for shape in shapes
    )
    return rf"\A(?:{'|'.join(alternatives)})\z"


def has_shape(text: Column, *shapes: str) -> Column:
    """Check whether a string has one of the shapes, using one regex match instead of computing its shape."""
    return text.rlike(shape_pattern(*shapes))


def email_local_part(email: Column | str) -> Column:
    """Return the substring before the first ``@``, or the whole string if there is none."""
    return substring_index(email, "@", 1)


def email_domain(email: Column | str) -> Column:
    """Return the substring after the first ``@``, or an empty string if there is none."""
    return substr(email, length(email_local_part(email)) + 2)


def _trim_padding_sql(column: str) -> str:
    """Build the SQL to trim padding. Most values only need ``trim``, which is much cheaper than a character list."""
    column_sql = identifier(column)
    return f"if(contains({column_sql}, '{NO_BREAK_SPACE}'), btrim({column_sql}, '{PADDING}'), trim({column_sql}))"
