"""Count the known data quality issues in the exports, as a single report for the team that owns the source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, last_day, lit, lower

from touchline.functions.numbers import total
from touchline.functions.text import has_shape, non_blank
from touchline.operators.cleaning import canonicalize_values
from touchline.operators.cohorts import data_cutoff, is_complete
from touchline.operators.linking import MATCHED
from touchline.operators.reshape import union_tables
from touchline.settings import DEFAULTS, WINDOW_DAYS, Settings

ISO_SHAPE = "9999-99-99"


def spelling_issues(
    raw_leads: DataFrame, raw_conversions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the issues that staging normalizes: non-ISO dates, decimal commas, and email and status variants."""
    is_unnormalized_email = col("email").isNotNull() & ~col("email").eqNullSafe(
        lower(non_blank("email"))
    )
    with_status = canonicalize_values(
        raw_conversions.withColumn("clean", col("status")),
        "clean",
        settings.status_synonyms,
    )
    lead_issues = count_issues(
        raw_leads,
        non_iso_date=_is_not_iso("created_at"),
        email_spelling=is_unnormalized_email,
    )
    contract_issues = count_issues(
        with_status,
        non_iso_date=_is_not_iso("signed_date"),
        email_spelling=is_unnormalized_email,
        decimal_comma=col("premium").contains(","),
        status_spelling=col("status") != col("clean"),
    )
    return (
        lead_issues.union(contract_issues)
        .groupBy("issue")
        .agg(F.sum("affected").alias("affected"))
    )


def record_issues(
    staged_leads: DataFrame, cleaned_conversions: DataFrame, links: DataFrame
) -> DataFrame:
    """Count duplicates, missing values and implausible values in the cleaned records."""
    lead_id_counts = staged_leads.groupBy("lead_id").agg(
        count("lead_id").alias("copies"),
        F.expr("count_if(vertical IS NULL OR region IS NULL) AS incomplete"),
    )
    contract_row_counts = cleaned_conversions.groupBy(*cleaned_conversions.columns).agg(
        count("*").alias("copies")
    )
    return union_tables(
        [
            count_issues(
                lead_id_counts,
                repeated_lead_id=col("copies") > 1,
                missing_vertical_or_region=col("incomplete"),
            ),
            count_issues(contract_row_counts, repeated_contract_row=col("copies") - 1),
            count_issues(
                links,
                contract_without_lead=col("link") != MATCHED,
                missing_premium=col("premium").isNull(),
                negative_premium=col("premium") < 0,
            ),
        ]
    )


def count_immature_leads(
    leads: DataFrame, links: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Count the lead mart rows in monthly cohorts that can still convert, without running attribution.

    The mart has one row per matched contract and one per lead that no contract references.
    """
    matched = links.filter(col("link") == MATCHED)
    unlinked_leads = leads.join(matched.select("lead_id").distinct(), "lead_id", "anti")
    mart_rows = unlinked_leads.select("lead_date").union(
        matched.select("linked_lead_date")
    )
    is_mature = is_complete(last_day("lead_date"), data_cutoff(matched), window_days)
    return count_issues(mart_rows.filter(~is_mature), lead_can_still_convert=lit(1))


def count_issues(df: DataFrame, **issues: Column) -> DataFrame:
    """Return one ``(issue, affected)`` row per keyword in a single pass. Values are predicates or per-row counts."""
    totals = df.agg(
        *(total(expr.cast("bigint")).alias(issue) for issue, expr in issues.items())
    )
    return totals.unpivot([], list(issues), "issue", "affected")


def _is_not_iso(column: str) -> Column:
    return ~has_shape(non_blank(column), ISO_SHAPE)
