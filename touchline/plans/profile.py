"""Profiling job: profile the raw text and linked records, and infer settings for staging."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from touchline.operators.customers import customer_addresses
from touchline.operators.reshape import with_literal_columns, union_tables
from touchline.plans.layers import Layers
from touchline.plans.steps import run_concurrently, store_all
from touchline.profiling import columns, dates, duplicates, issues, lags, links
from touchline.quality.assertions import check_one_domain_per_name
from touchline.sources.files import HadoopFileSystem
from touchline.sources.scratch import store

log = logging.getLogger(__name__)

SETTINGS_FILE = "settings.json"


def date_columns(layers: Layers) -> dict[str, DataFrame]:
    return {"created_at": layers.raw_leads, "signed_date": layers.raw_conversions}


def duplicates_per_export(layers: Layers) -> DataFrame:
    """Summarize exact duplicates and duplicate keys in both exports after cleaning."""
    lead_summary = duplicates.duplicate_summary(layers.staged_leads, "lead_id")
    contract_summary = duplicates.duplicate_summary(
        layers.cleaned_conversions, "conversion_id"
    )
    return with_literal_columns(lead_summary, dataset="raw_leads").union(
        with_literal_columns(contract_summary, dataset="raw_conversions")
    )


def learn_date_formats(layers: Layers, folder: str) -> DataFrame:
    """Store the verdict on each date shape, and a ``settings.json`` with the formats that the data proves.

    A shape with proof of two formats is reported as an error and left out, so that its dates show up as
    missing instead of landing on wrong days.
    """
    verdicts = store(
        dates.infer_date_formats(date_columns(layers)), f"{folder}/date_formats"
    )
    formats = {}
    # Only the six shapes that have candidate formats can pass this filter.
    for row in verdicts.filter("verdict != 'undecided'").collect():
        if row.verdict == "conflict":
            log.error(
                "dates of shape %s come both month-first and day-first; no format is inferred",
                row.shape,
            )
        else:
            formats[row.shape] = row.inferred_format
    settings = replace(layers.settings, date_formats=formats)
    HadoopFileSystem(verdicts.sparkSession, folder).create_text(
        f"{folder}/{SETTINGS_FILE}", settings.to_json()
    )
    return verdicts


def profile_exports(layers: Layers, folder: str) -> dict[str, DataFrame]:
    """Write all profiles of both exports under ``folder``; ``issues`` quantifies the thirteen known data issues."""
    spark = layers.raw_leads.sparkSession
    text_builders = {
        "shapes": partial(columns.shape_profile, layers.exports),
        "missing_values": partial(columns.missing_share, layers.exports),
        "categories": partial(columns.categorical_value_counts, layers.exports),
        "duplicates": partial(duplicates_per_export, layers),
    }

    def profile_linked_records() -> dict[str, DataFrame]:
        contracts = layers.stored_links
        leads = layers.stored_leads
        builders = {
            "issues": partial(_compute_issue_counts, layers),
            "links": partial(links.link_status_summary, contracts, leads),
            "attribution_window": partial(
                lags.estimate_attribution_window, contracts, leads
            ),
        }
        return store_all(spark, builders, folder)

    steps = [
        profile_linked_records,
        partial(store_all, spark, text_builders, folder),
        partial(learn_date_formats, layers, folder),
    ]
    linked_profiles, text_profiles, date_formats = run_concurrently(spark, steps)
    return {**text_profiles, "date_formats": date_formats, **linked_profiles}


def _compute_issue_counts(layers: Layers) -> DataFrame:
    contracts = layers.stored_links
    leads = layers.stored_leads
    addresses = customer_addresses(leads, contracts)
    return union_tables(
        [
            issues.spelling_issues(
                layers.raw_leads, layers.raw_conversions, layers.settings
            ),
            issues.record_issues(
                layers.staged_leads, layers.cleaned_conversions, contracts
            ),
            issues.count_issues(
                check_one_domain_per_name(addresses), name_with_several_domains=lit(1)
            ),
            issues.count_issues(
                lags.leads_after_linked(contracts, leads), named_lead_not_last=lit(1)
            ),
            issues.count_immature_leads(leads, contracts, layers.window_days),
        ]
    )
