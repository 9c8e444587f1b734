"""Read complete CSV records in parallel, even within a single file.

Spark's multiline CSV reader uses one task per file, skips blank records and accepts unescaped quotes. Files are
therefore read as splittable text, and lines that end inside a quoted field are concatenated with the next line.

A boundary line (non-null ``stop``) cannot occur mid-record. A multiline record spans from a boundary that opens a
quoted field to the next boundary, provided that one closes it. Any other line is a single record, even if malformed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    last,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

TEXT_OPTIONS = {"lineSep": "\n"}

_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",]*+)'
_MULTILINE_START_PATTERN = rf'\A(?:{FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
_MULTILINE_CONTINUATION_PATTERN = rf'\A{_QUOTED_CONTENT_PATTERN}(?:",(?:{FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN})?\z'
_MULTILINE_END_PATTERN = rf'\A{_QUOTED_CONTENT_PATTERN}"(?:,{FIELD_PATTERN})*+\r?\z'


def read_records(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read the given files or directories recursively and apply ``assemble_records``."""
    reader = spark.read.options(**TEXT_OPTIONS, recursiveFileLookup="true")
    return assemble_records(
        with_file_metadata(
            reader.text(paths if isinstance(paths, str) else list(paths))
        )
    )


def with_file_metadata(lines_df: DataFrame) -> DataFrame:
    """Add the ``file`` path and ``split`` byte offset to each line of a batch or streaming text source."""
    return lines_df.selectExpr(
        "*", "_metadata.file_path AS file", "_metadata.file_block_start AS split"
    )


def assemble_records(lines_df: DataFrame) -> DataFrame:
    """Assemble lines into one ``record`` per row, flagging the first record of each file with ``is_header``.

    The input must come directly from ``with_file_metadata``. An unmatched quote corrupts only its own line.
    Additional columns are passed through and must be constant within a file.
    """
    file_cols = [name for name in lines_df.columns if name not in ("value", "split")]
    text = col("value")
    quote_flags = struct(
        text.rlike(_MULTILINE_START_PATTERN).alias("opens"),
        text.rlike(_MULTILINE_END_PATTERN).alias("closes"),
    )
    boundary = when(
        text.contains('"') & ~text.rlike(_MULTILINE_CONTINUATION_PATTERN), quote_flags
    )
    # The ID increases in line order within a split, even when a task is retried.
    flagged_df = lines_df.withColumns(
        {"line": monotonically_increasing_id(), "stop": boundary}
    )
    # Safe to broadcast: one row per split is no more than Spark already holds to plan the scan.
    chunked_df = flagged_df.join(
        broadcast(_assign_splits_to_chunks(flagged_df)), ["file", "split"]
    )

    window_spec = "PARTITION BY file, chunk ORDER BY split, line"
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    # When consecutive boundaries could each start a multiline record, every second one ends a record instead.
    numbered_df = (
        chunked_df.selectExpr(
            "*",
            f"count(stop) {running_window} AS stops",
            f"stop.opens AND lead(stop.closes, 1, false) IGNORE NULLS OVER ({window_spec}) AS could_begin",
            f"chunk = 0 AND row_number() OVER ({window_spec}) = 1 AS is_header",
        )
        .selectExpr(
            "*",
            f"(stops - max(if(NOT could_begin, stops, 0)) {running_window}) % 2 = 0 AS ends_record",
        )
        .selectExpr(
            "*",
            f"count_if(ends_record) {running_window} - int(ends_record) AS record_no",
        )
    )
    records_df = numbered_df.groupBy(*file_cols, "chunk", "record_no").agg(
        bool_or("is_header").alias("is_header"),
        expr(
            r"array_join(sort_array(collect_list(struct(split, line, value))).value, '\n') AS value"
        ),
    )
    strip_trailing_cr_sql = (
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS record"
    )
    return records_df.selectExpr(*file_cols, "is_header", strip_trailing_cr_sql)


def _assign_splits_to_chunks(lines_df: DataFrame) -> DataFrame:
    """Assign each split a zero-based ``chunk`` index. Adjacent splits share a chunk if a record may span both."""
    boundary_line_id = when(col("stop").isNotNull(), col("line"))
    splits_df = lines_df.groupBy("file", "split").agg(
        min_by("stop.closes", boundary_line_id).alias("first_closes"),
        max_by("stop.opens", boundary_line_id).alias("last_opens"),
    )
    file_window = Window.partitionBy("file")
    preceding_window = file_window.orderBy("split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prev_opens_quote = last("last_opens", ignorenulls=True).over(preceding_window)
    next_closes_quote = last("first_closes", ignorenulls=True).over(
        file_window.orderBy(desc("split"))
    )
    flagged_df = splits_df.withColumn(
        "is_cut",
        (count("*").over(preceding_window) > 0)
        & ~(prev_opens_quote & next_closes_quote).eqNullSafe(True),
    )
    return flagged_df.select(
        "file",
        "split",
        count_if("is_cut").over(file_window.orderBy("split")).alias("chunk"),
    )
