"""Report jobs: each writes a folder of Parquet tables for notebooks and dashboards to read."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from touchline.plans.steps import store_all
from touchline.reports import channels, customers, journeys, kpis, leads
from touchline.sources.scratch import store


def write_lead_report(mart: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write the conversion, time-to-sign, touchpoint and follow-up reports for a materialized lead mart."""
    reports = (
        leads.conversion_overview,
        leads.preview_rows,
        leads.conversion_funnel,
        leads.time_to_sign_by_channel,
        leads.multi_touch_conversions,
        leads.follow_up_leads,
    )
    return store_all(
        mart.sparkSession,
        {report.__name__: partial(report, mart) for report in reports},
        folder,
    )


def write_kpi_report(
    marts: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write the headline KPIs and supporting channel, cohort and customer tables for a set of materialized marts."""
    lead_mart = marts["lead_attribution"]
    monthly_mart = marts["monthly_cohort_kpis"]
    journey_mart = marts["customer_journeys"]
    customer_mart = marts["customer_lifecycle"]

    def build_lifecycle_flow() -> DataFrame:
        return customers.lifecycle_flow(
            store(
                customers.lifecycle_segments(customer_mart),
                f"{folder}/lifecycle_segments",
            )
        )

    reports = {
        "headline_kpis": partial(
            kpis.headline_kpis, lead_mart, monthly_mart, journey_mart, customer_mart
        ),
        "lifecycle_flow": build_lifecycle_flow,
        "customer_summary": partial(customers.customer_summary, customer_mart),
        "return_behaviour": partial(customers.return_behaviour, customer_mart),
        "conversion_by_touch_count": partial(
            customers.conversion_by_touch_count, customer_mart
        ),
        "conversion_paths": partial(journeys.conversion_paths, journey_mart),
        "channel_performance": partial(channels.channel_performance, lead_mart),
        "channel_scorecard": partial(channels.channel_scorecard, lead_mart),
        "vertical_scorecard": partial(channels.vertical_scorecard, lead_mart),
        "lead_month_cohorts": partial(channels.lead_month_cohorts, monthly_mart),
    }
    return store_all(lead_mart.sparkSession, reports, folder)
