"""Detect and mask credentials in text using only Spark SQL.

Known formats are matched by regex. Unknown formats are detected by entropy: a window slides over each long run
of one character class, and the run is flagged as a secret if the Shannon entropy of any window reaches the
threshold for that class. An allow-list suppresses high-entropy runs, but never a known format.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    concat,
    expr,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from touchline.llm.frames import column, let, prefix_scan


class SecretFormat(NamedTuple):
    """A known secret format. The entire match is ignored if its capture ``group`` is shorter than ``shortest``."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 0


class CharacterClass(NamedTuple):
    """An alphabet used by secrets, with the entropy threshold (bits per character) at which a window is flagged."""

    kind: str
    alphabet: str
    window: int
    threshold: float


# An assignment to a credential-like name, a cloud access key id, and a long hexadecimal key.
SECRET_FORMATS = (
    SecretFormat(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretFormat("access", r"AKIA[A-Z0-9]{16,}"),
    SecretFormat("hex", r"[0-9a-f]{24,}"),
)

# At least 95% of random windows reach the threshold for their class.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.0),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 24, 3.6),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
)

# High-entropy false positives: words and names, numbers, paths and slugs, UUIDs, integrity
# checksums, placeholders, and alphabet sequences.
ALLOW_LIST = (
    r"^(?:[A-Z]?[a-z]{2,}+|[+/_-])++[0-9]{0,4}$",
    r"^[^A-Za-z]+$",
    r"^[/_-]*+(?:(?:[A-Z]?[a-z]++|[A-Z]++)?[0-9]*+(?:[/_-]++|$))++$",
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",
    r"^sha(?:1|256|384|512)-",
    r"(?i)example|sample|dummy|placeholder|changeme|x{8}",
    r"(?i)abcdefghij|0123456789",
)

MASK = "[SECRET]"


def find_secrets(
    documents: DataFrame,
    text_col: str = "text",
    output_col: str = "secrets",
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``output_col`` with the ``secret_spans`` of each full text, replacing any existing column of that name.

    Rows are scanned independently, without a shuffle, so duplicates are preserved. Null or empty text has no spans.
    """
    return documents.withColumn(
        output_col, secret_spans(column(text_col), allow_list=allow_list)
    )


def mask_secrets(
    documents: DataFrame,
    text_col: str = "text",
    mask: str = MASK,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace each secret in ``text_col`` with ``mask``, merging overlaps. Other text and nulls are unchanged."""
    original = column(text_col)

    def redact(spans: Column, max_ends: Column) -> Column:
        def mask_segment(span: Column, i: Column) -> Column:
            offset = coalesce(get(max_ends, i - 1), lit(0))
            return when(
                span.start >= offset,
                concat(original.substr(offset + 1, span.start - offset), lit(mask)),
            )

        suffix = substr(original, coalesce(array_max(max_ends), lit(0)) + 1)
        return concat(array_join(transform(spans, mask_segment), ""), suffix)

    secrets = secret_spans(original, allow_list=allow_list)
    return documents.withColumn(
        text_col,
        let(
            secrets,
            lambda spans: let(
                _running_max_end(spans), lambda ends: redact(spans, ends)
            ),
        ),
    )


def secret_spans(
    text: Column,
    formats: Sequence[SecretFormat] = SECRET_FORMATS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return an array of (``kind``, ``start``, ``end``, ``entropy``), sorted by start, then by kind in listed order.

    Offsets are zero-based and count code points, with an exclusive end. Matches of different formats may overlap,
    and have null entropy. A high-entropy run is dropped if an earlier span covers it.
    """
    content = coalesce(text, lit(""))
    format_spans = [
        _known_format_spans(content, spec, rank) for rank, spec in enumerate(formats)
    ]
    entropy_spans = [
        _high_entropy_spans(content, spec, rank, allow_list)
        for rank, spec in enumerate(classes, len(formats))
    ]

    def drop_covered(spans: Column, max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: span.entropy.isNull()
            | (i == 0)
            | (span.end > get(max_ends, i - 1)),
        )

    sorted_spans = sort_array(concat(*format_spans, *entropy_spans))
    filtered = let(
        sorted_spans,
        lambda spans: let(
            _running_max_end(spans), lambda ends: drop_covered(spans, ends)
        ),
    )
    return transform(
        filtered,
        lambda span: struct(
            *(span[x].alias(x) for x in ("kind", "start", "end", "entropy"))
        ),
    )


def max_window_entropy(run: Column, alphabet: str, window: int) -> Column:
    """Return the maximum sliding-window entropy, in bits per character, of a run at least one window long.

    The entropy of a window is ``log2(window) - mass / window``, where ``mass`` is the sum of ``n * log2(n)`` over
    its character counts. Each step changes two counts, so only those two terms of ``mass`` are updated.
    """

    def n_log_n(count: Column) -> Column:
        return when(count > 1, count * log2(count)).otherwise(0.0)

    def slide_window(state: Column, step: Column) -> Column:
        n_out = get(state.counts, step.leaves)
        n_in = state.counts[step.enters]
        delta = when(
            step.enters != step.leaves,
            n_log_n(n_in + 1) - n_log_n(n_in) + n_log_n(n_out - 1) - n_log_n(n_out),
        )
        mass = state.mass + delta.otherwise(0.0)
        counts = transform(
            state.counts,
            lambda n, code: n
            + (code == step.enters).cast("int")
            - (code == step.leaves).cast("int"),
        )
        min_mass = when(step.is_full, least(state.least, mass))
        return struct(
            counts.alias("counts"), mass.alias("mass"), min_mass.alias("least")
        )

    def build_steps(codes: Column) -> Column:
        def build_step(code: Column, i: Column) -> Column:
            outgoing_code = coalesce(get(codes, i - window), lit(-1))
            return struct(
                code.alias("enters"),
                outgoing_code.alias("leaves"),
                (i >= window - 1).alias("is_full"),
            )

        return transform(codes, build_step)

    codes = transform(
        split(run, ""), lambda character: instr(lit(alphabet), character) - 1
    )
    initial = expr(
        f"named_struct('counts', array_repeat(0, {len(alphabet)}), 'mass', 0D, 'least', double(NULL))"
    )
    return aggregate(
        let(codes, build_steps),
        initial,
        slide_window,
        lambda state: log2(lit(window)) - state.least / window,
    )


def _known_format_spans(text: Column, spec: SecretFormat, rank: int) -> Column:
    def meets_min_length(match: Column) -> Column:
        return (
            length(regexp_extract(match.value, spec.pattern, spec.group))
            >= spec.shortest
        )

    matches = F.filter(_find_matches(text, spec.pattern), meets_min_length)
    return transform(
        matches,
        lambda match: _make_span(match, rank, spec.kind, lit(None).cast("double")),
    )


def _high_entropy_spans(
    text: Column, spec: CharacterClass, rank: int, allow_list: Sequence[str]
) -> Column:
    runs = _find_matches(text, f"[{re.escape(spec.alphabet)}]{{{spec.window},}}")
    if allow_list:
        runs = F.filter(
            runs,
            lambda run: ~run.value.rlike(
                "|".join(f"(?:{pattern})" for pattern in allow_list)
            ),
        )
    spans = transform(
        runs,
        lambda run: _make_span(
            run,
            rank,
            spec.kind,
            max_window_entropy(run.value, spec.alphabet, spec.window),
        ),
    )
    return F.filter(spans, lambda span: span.entropy >= spec.threshold)


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the ``value`` and ``end`` of each leftmost non-overlapping match, by summing gap and match lengths."""

    def add_offsets(values: Column) -> Column:
        strides = zip_with(
            split(text, pattern), values, lambda gap, value: length(gap) + length(value)
        )
        end_offsets = when(size(values) > 0, prefix_scan(strides, lambda a, b: a + b))
        return let(
            end_offsets,
            lambda ends: transform(
                values, lambda x, i: struct(x.alias("value"), ends[i].alias("end"))
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _make_span(match: Column, rank: int, kind: str, entropy: Column) -> Column:
    fields = {
        "start": match.end - length(match.value),
        "rank": lit(rank),
        "end": match.end,
        "kind": lit(kind),
    }
    return struct(
        *(value.alias(name) for name, value in fields.items()), entropy.alias("entropy")
    )


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum of the end offsets of the sorted spans."""
    return prefix_scan(spans.end, greatest)
