"""Infer date formats from the data and measure the impact of parsing with the wrong format.

Dates have low cardinality, so each profile aggregates to distinct strings first and parses each one once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_first,
    expr,
    inline,
    lit,
    struct,
    when,
)

from touchline.functions.dates import parse_date_by_shape, days_between, month_start
from touchline.functions.numbers import total
from touchline.functions.text import non_blank, trim_padding
from touchline.operators.cleaning import cast_ids, trim_blank_to_null, with_value_shape
from touchline.operators.reshape import with_literal_columns, union_tables
from touchline.operators.skew import skew_safe_semi_join
from touchline.settings import DATE_FORMATS
from touchline.sources.scratch import materialize

Formats = Mapping[str, str]
# Maps each date column name to the DataFrame that contains it.
DateColumns = Mapping[str, DataFrame]

SLASH_SHAPE = "99/99/9999"


def _candidate_formats(first: str, second: str) -> dict[str, str]:
    """Map shapes to formats for one day/month order, covering year-first, year-last and common separators."""
    patterns = {
        "9999-99-99": f"yyyy-{first}-{second}",
        "99-99-9999": f"{first}-{second}-yyyy",
    }
    return {
        shape.replace("-", sep): pattern.replace("-", sep)
        for shape, pattern in patterns.items()
        for sep in "-./"
    }


MONTH_FIRST = _candidate_formats("MM", "dd")
DAY_FIRST = _candidate_formats("dd", "MM")


def date_format_evidence(columns: DateColumns) -> DataFrame:
    """Count the distinct strings per shape that match one format, both (ambiguous) or neither (unknown)."""
    matched_format = (
        when(col("month_first") & col("day_first"), "ambiguous")
        .when(col("month_first"), _format_for_shape(MONTH_FIRST))
        .when(col("day_first"), _format_for_shape(DAY_FIRST))
        .otherwise("unknown")
    )
    return (
        _try_date_formats(columns)
        .groupBy("shape", matched_format.alias("reading"))
        .agg(count("*").alias("distinct_values"))
    )


def infer_date_formats(columns: DateColumns) -> DataFrame:
    """Infer each shape's format from its unambiguous values and count the rows it parses.

    The verdict is ``conflict`` if there is evidence for both orders, and ``undecided`` if there is none.
    """
    by_shape = _try_date_formats(columns).groupBy("shape")
    evidence = by_shape.agg(
        expr("count_if(month_first AND NOT day_first) AS for_month_first"),
        expr("count_if(day_first AND NOT month_first) AS for_day_first"),
        expr("sum(if(month_first, row_count, 0)) AS month_first_rows"),
        expr("sum(if(day_first, row_count, 0)) AS day_first_rows"),
        F.sum("row_count").alias("row_count"),
    )
    has_month_first = col("for_month_first") > 0
    has_day_first = col("for_day_first") > 0

    def choose_by_inferred_order(
        month_first_value: Column, day_first_value: Column
    ) -> Column:
        return when(has_month_first & ~has_day_first, month_first_value).when(
            has_day_first & ~has_month_first, day_first_value
        )

    verdict = when(has_month_first & has_day_first, "conflict").when(
        has_month_first | has_day_first, "inferred"
    )
    return evidence.select(
        "shape",
        verdict.otherwise("undecided").alias("verdict"),
        choose_by_inferred_order(
            _format_for_shape(MONTH_FIRST), _format_for_shape(DAY_FIRST)
        ).alias("inferred_format"),
        (col("for_month_first") + col("for_day_first")).alias("evidence_values"),
        "row_count",
        choose_by_inferred_order(col("month_first_rows"), col("day_first_rows"))
        .otherwise(0)
        .alias("parsed_rows"),
    )


def compare_date_strategies(
    columns: DateColumns,
    formats: Formats = DATE_FORMATS,
    rivals: Mapping[str, Sequence[Formats]] | None = None,
) -> DataFrame:
    """Count the values that parse, fail or differ from shape-based parsing, per column and strategy.

    A strategy is a list of format mappings, tried in order. The default alternatives (``rivals``) are one fixed
    format, which fails on most dates, and per-value guessing, which silently swaps day and month.
    """
    if rivals is None:
        rivals = {
            "fixed": [{SLASH_SHAPE: MONTH_FIRST[SLASH_SHAPE]}],
            "guess": [MONTH_FIRST, DAY_FIRST],
        }
    parsed_dates = {
        strategy: coalesce(
            *(parse_date_by_shape("text", format_map) for format_map in format_maps)
        )
        for strategy, format_maps in {"by_shape": [formats], **rivals}.items()
    }
    metrics = array(*(_strategy_metrics(strategy) for strategy in parsed_dates)).alias(
        "outcomes"
    )
    return union_tables(
        with_literal_columns(
            _distinct_date_strings({name: df})
            .withColumns(parsed_dates)
            .agg(metrics)
            .select(inline("outcomes")),
            column_name=name,
        )
        for name, df in columns.items()
    )


def misread_dates(columns: DateColumns, formats: Formats = DATE_FORMATS) -> DataFrame:
    """Return the date strings where per-value guessing disagrees with ``formats``, with both parsed dates."""
    parsed_dates = {
        "by_shape_date": parse_date_by_shape("text", formats),
        "guessed_date": coalesce(
            parse_date_by_shape("text", MONTH_FIRST),
            parse_date_by_shape("text", DAY_FIRST),
        ),
    }
    date_strings = union_tables(
        with_literal_columns(_distinct_date_strings({name: df}), column_name=name)
        for name, df in columns.items()
    )
    # Materialize to stop Spark from pushing the filter below the aggregation and parsing every row.
    misparsed = (
        materialize(date_strings)
        .withColumns(parsed_dates)
        .filter("NOT by_shape_date <=> guessed_date")
    )
    days_off = days_between(*parsed_dates).alias("days_off")
    return misparsed.select(
        "column_name",
        col("text").alias("date_text"),
        *parsed_dates,
        days_off,
        "row_count",
    )


def date_parse_audit(
    columns: DateColumns, formats: Formats = DATE_FORMATS
) -> DataFrame:
    """Report the parsed count, failed count and date range of each column under ``formats``."""
    return compare_date_strategies(columns, formats, rivals={}).drop(
        "strategy", "differing"
    )


def monthly_event_volume(leads: DataFrame, conversions: DataFrame) -> DataFrame:
    """Count cleaned lead and contract rows per event month to show where each export ends."""
    created = leads.select(
        month_start("created_at").alias("event_month"),
        lit("lead created").alias("event"),
    )
    signed = conversions.select(month_start("signed_date"), lit("contract signed"))
    volume = (
        created.union(signed)
        .groupBy("event_month", "event")
        .agg(count("event_month").alias("event_count"))
    )
    return volume.filter("event_count > 0")


def slash_date_convention_check(
    raw_leads: DataFrame, raw_conversions: DataFrame, formats: Formats = DATE_FORMATS
) -> DataFrame:
    """Parse slash dates as month-first and day-first to check which gives plausible lead-to-signing lags.

    Covers every pair of distinct lead and signing date strings per lead id. Pair counts are derived
    from aggregates per id and day, without materializing the cross product.
    """
    signing_dates = _date_strings_by_lead(raw_conversions, "signed_date", is_lead=False)
    lead_dates = skew_safe_semi_join(
        _date_strings_by_lead(raw_leads, "created_at", is_lead=True),
        signing_dates,
        ["lead_id"],
    )
    date_strings = (
        lead_dates.unionByName(signing_dates)
        .distinct()
        .filter("lead_id IS NOT NULL")
        .withColumn("text", trim_padding("text"))
    )
    parsed_dates = {
        name: parse_date_by_shape(
            "text", {**formats, SLASH_SHAPE: format_map[SLASH_SHAPE]}
        )
        for name, format_map in {
            "month-first": MONTH_FIRST,
            "day-first": DAY_FIRST,
        }.items()
    }
    daily_counts = (
        date_strings.withColumns(parsed_dates)
        .unpivot(["lead_id", "is_lead"], list(parsed_dates), "slash_dates_read", "day")
        .groupBy("lead_id", "slash_dates_read", "day")
        .agg(
            count_if("is_lead").alias("leads"),
            count_if(~col("is_lead")).alias("signings"),
        )
    )
    descending_window = Window.partitionBy("lead_id", "slash_dates_read").orderBy(
        desc_nulls_first("day")
    )
    unbounded_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    dated_lead_count = when(col("day").isNotNull(), col("leads")).otherwise(0)
    lead_day = when(col("leads") > 0, col("day"))
    lag_stats = daily_counts.withColumns(
        {
            "partners": F.sum("leads").over(unbounded_window),
            "valid": when(
                col("day").isNotNull(), F.sum(dated_lead_count).over(unbounded_window)
            ).otherwise(0),
            "later": F.sum(dated_lead_count).over(descending_window) - dated_lead_count,
            "shortest": days_between(F.max(lead_day).over(unbounded_window), "day"),
            "longest": days_between(F.min(lead_day).over(unbounded_window), "day"),
        }
    )
    return (
        lag_stats.filter("signings > 0 AND partners > 0")
        .groupBy("slash_dates_read")
        .agg(
            expr("sum(signings * partners) AS contracts"),
            expr("sum(signings * (partners - valid)) AS not_a_valid_date"),
            expr("sum(signings * later) AS signed_before_lead"),
            F.min("shortest").alias("min_days_to_sign"),
            F.max("longest").alias("max_days_to_sign"),
        )
    )


def _date_strings_by_lead(raw_df: DataFrame, column: str, is_lead: bool) -> DataFrame:
    with_typed_ids = cast_ids(trim_blank_to_null(raw_df, ["lead_id"]), ["lead_id"])
    return with_typed_ids.select(
        "lead_id", col(column).alias("text"), lit(is_lead).alias("is_lead")
    )


def _distinct_date_strings(columns: DateColumns) -> DataFrame:
    date_strings = union_tables(
        df.select(non_blank(name).alias("text")) for name, df in columns.items()
    )
    return (
        date_strings.groupBy("text")
        .agg(count("text").alias("row_count"))
        .filter("row_count > 0")
    )


def _try_date_formats(columns: DateColumns) -> DataFrame:
    """Return each distinct string with its shape and flags for whether it parses month-first and day-first."""
    formats_by_order = {"month_first": MONTH_FIRST, "day_first": DAY_FIRST}
    validity_flags = {
        name: parse_date_by_shape("text", formats).isNotNull()
        for name, formats in formats_by_order.items()
    }
    return with_value_shape(_distinct_date_strings(columns), "text").withColumns(
        validity_flags
    )


def _format_for_shape(formats: Formats) -> Column:
    return coalesce(
        *(
            when(col("shape") == shape, date_format)
            for shape, date_format in formats.items()
        )
    )


def _strategy_metrics(strategy: str) -> Column:
    parsed_date = col(strategy)

    def count_rows_where(condition: Column) -> Column:
        return total(when(condition, col("row_count")))

    return struct(
        lit(strategy).alias("strategy"),
        count_rows_where(parsed_date.isNotNull()).alias("parsed"),
        count_rows_where(parsed_date.isNull()).alias("failed"),
        count_rows_where(~parsed_date.eqNullSafe(col("by_shape"))).alias("differing"),
        F.min(parsed_date).alias("earliest"),
        F.max(parsed_date).alias("latest"),
    )
