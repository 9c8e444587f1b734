"""Data profiling queries for the raw lead and conversion exports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import sketches
from touchline.operators.linking import link_with_lead_details, orphan_contracts
from touchline.plans import profile
from touchline.plans.layers import Layers
from touchline.profiling import amounts, columns, dates, duplicates, lags, links
from touchline.sources.scratch import materialize, store
from touchline.sources.versions import new_output

log = logging.getLogger(__name__)


def profile_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all profiles for both exports and return the size of each of the 13 known data quality issues."""
    with new_output(spark, output_dir) as output_path:
        return profile.profile_exports(Layers.read(spark, data_dir), output_path)[
            "issues"
        ]


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts and schemas of both exports before and after staging."""
    return columns.table_overview(Layers.read(spark, data_dir).source_tables)


def missing_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of null and blank values in each raw column."""
    return columns.missing_share(Layers.read(spark, data_dir).exports)


def column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, missing values and distinct values for each raw column."""
    return columns.column_overview(Layers.read(spark, data_dir).exports)


def shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the format patterns found in each raw column."""
    return columns.shape_profile(Layers.read(spark, data_dir).exports)


def categorical_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for low-cardinality columns to reveal inconsistent spellings."""
    return columns.categorical_value_counts(Layers.read(spark, data_dir).exports)


def email_normalization_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct email addresses after each normalization step."""
    return columns.normalization_funnel(Layers.read(spark, data_dir).exports, "email")


def date_format_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which date strings are unambiguously day-first or month-first."""
    return dates.date_format_evidence(
        profile.date_columns(Layers.read(spark, data_dir))
    )


def infer_date_formats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer one date format per value pattern and write the formats to a settings file for staging."""
    with new_output(spark, output_dir) as output_path:
        return profile.learn_date_formats(Layers.read(spark, data_dir), output_path)


def compare_date_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare parse failures from a single fixed format with misparsed dates from per-value format inference."""
    layers = Layers.read(spark, data_dir)
    return dates.compare_date_strategies(
        profile.date_columns(layers), layers.settings.date_formats
    )


def misread_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return date strings where per-value inference and the configured formats disagree, with both parsed dates."""
    layers = Layers.read(spark, data_dir)
    return dates.misread_dates(
        profile.date_columns(layers), layers.settings.date_formats
    )


def date_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse failure count and the range of parsed dates under the configured formats."""
    layers = Layers.read(spark, data_dir)
    return dates.date_parse_audit(
        profile.date_columns(layers), layers.settings.date_formats
    )


def slash_date_convention_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether slash-separated dates are month-first or day-first, based on the lead-to-signing lag."""
    layers = Layers.read(spark, data_dir)
    return dates.slash_date_convention_check(
        layers.raw_leads, layers.raw_conversions, layers.settings.date_formats
    )


def monthly_event_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leads created and contracts signed per calendar month."""
    layers = Layers.read(spark, data_dir)
    return dates.monthly_event_volume(layers.staged_leads, layers.cleaned_conversions)


def premium_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total amount of premiums lost in a plain numeric cast because of decimal commas."""
    return amounts.numeric_cast_loss(
        Layers.read(spark, data_dir).raw_conversions, "premium"
    )


def premium_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the premium distribution per status and overall, with exact quartiles."""
    summary = amounts.numeric_summary(
        Layers.read(spark, data_dir).cleaned_conversions, "premium", by="status"
    )
    return summary.withColumnRenamed("count", "premiums")


def premium_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contract rows with a missing, unparseable or negative premium."""
    layers = Layers.read(spark, data_dir)
    return amounts.premium_exceptions(layers.raw_conversions, layers.settings)


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize exact duplicates and duplicate keys in both exports after cleaning."""
    return profile.duplicates_per_export(Layers.read(spark, data_dir))


def duplicate_lead_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows with a duplicate lead ID."""
    return duplicates.duplicate_key_rows(
        Layers.read(spark, data_dir).staged_leads, "lead_id"
    )


def duplicate_conflict_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-column conflicts among duplicate leads, to help trace the upstream join that produced them."""
    conflict_shares = duplicates.duplicate_conflict_share(
        Layers.read(spark, data_dir).staged_leads, "lead_id"
    )
    return conflict_shares.withColumnsRenamed(
        {"repeated_keys": "repeated_leads", "conflicting_keys": "conflicting_leads"}
    )


def leads_per_person_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of lead counts per person."""
    return duplicates.leads_per_person_distribution(Layers.read(spark, data_dir).leads)


def multi_domain_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leads whose name appears with more than one email domain."""
    return duplicates.multi_domain_leads(Layers.read(spark, data_dir).stored_leads)


def link_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize contract-to-lead links: counts, ID ranges, and whether the person and vertical match."""
    layers = Layers.read(spark, data_dir)
    return links.link_status_summary(
        link_with_lead_details(layers.contracts, layers.leads), layers.leads
    )


def link_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lead IDs by the number of contracts that reference them."""
    return links.link_cardinality(Layers.read(spark, data_dir).contracts)


def close_contract_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts signed close together per person and vertical, to tell repeat purchases from duplicates."""
    layers = Layers.read(spark, data_dir)
    return links.close_contract_pairs(layers.linked_contracts, layers.window_days)


def orphan_email_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether contracts with no matching lead could be attributed by email alone."""
    layers = Layers.read(spark, data_dir)
    orphans = materialize(orphan_contracts(layers.linked_contracts))
    return links.orphan_email_candidates(orphans, layers.mart, layers.window_days)


def lead_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's number of candidate contracts and the contract it is assigned to."""
    layers = Layers.read(spark, data_dir)
    return links.lead_candidates(
        layers.stored_leads, layers.stored_links, layers.window_days
    )


def contested_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leads with multiple candidate contracts."""
    layers = Layers.read(spark, data_dir)
    return links.contested_leads(
        layers.stored_leads, layers.stored_links, layers.window_days
    )


def lead_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count linked leads and other leads by the number of days before signing."""
    layers = Layers.read(spark, data_dir)
    return lags.lead_lags(layers.stored_links, layers.stored_leads)


def lag_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of lead-to-signing lags in five-day bins."""
    return lags.lag_histogram(lead_lags(spark, data_dir))


def estimate_attribution_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest attribution window that covers every lead referenced by a contract."""
    layers = Layers.read(spark, data_dir)
    return lags.estimate_attribution_window(layers.stored_links, layers.stored_leads)


def window_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the leads covered by attribution windows of different lengths."""
    layers = Layers.read(spark, data_dir)
    return lags.window_sensitivity(layers.stored_links, layers.stored_leads)


def leads_after_linked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contracts with additional leads between the linked lead and the signing date."""
    layers = Layers.read(spark, data_dir)
    return lags.leads_after_linked(layers.stored_links, layers.stored_leads)


def days_to_next_lead(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return days from each signing to the person's next lead in that vertical; write the result and a summary."""
    layers = Layers.read(spark, data_dir)
    with new_output(spark, output_dir) as output_path:
        next_leads = store(
            lags.days_to_next_lead(layers.stored_links, layers.stored_leads),
            f"{output_path}/contracts",
        )
        summary = store(lags.next_lead_summary(next_leads), f"{output_path}/summary")
    log.info("days to the next lead: %s", summary.first().asDict())
    return next_leads


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a sketch per month and channel, then use them to estimate distinct customers per group and overall."""
    reach_sketches = sketches.reach_sketches(Layers.read(spark, data_dir).staged_leads)
    with new_output(spark, output_dir) as output_path:
        return sketches.distinct_customers(
            store(reach_sketches, f"{output_path}/sketches")
        )


def approx_premium_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate premium percentiles per contract status."""
    return sketches.premium_quantiles(Layers.read(spark, data_dir).staged_conversions)


def approx_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: placeholder or shared email addresses with enough leads to skew customer metrics."""
    return sketches.heavy_hitter_addresses(Layers.read(spark, data_dir).staged_leads)
