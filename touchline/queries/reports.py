"""Business report queries built from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.cohorts import data_cutoff
from touchline.operators.customers import customer_lifecycle
from touchline.operators.journeys import (
    customer_journeys,
    filter_touchpoints_by_journey,
)
from touchline.operators.linking import with_attributed_vertical
from touchline.plans.layers import Layers
from touchline.plans.refresh import write_marts
from touchline.plans.reporting import write_kpi_report, write_lead_report
from touchline.reports import channels, customers, journeys, leads
from touchline.sources.scratch import materialize, create_scratch_dir
from touchline.sources.versions import new_output


def lead_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all lead report tables and return the single-row conversion overview."""
    mart = Layers.read(spark, data_dir).stored_mart
    with new_output(spark, output_dir) as output_path:
        return write_lead_report(mart, output_path)["conversion_overview"]


def kpi_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all KPI report tables and return the four headline KPIs."""
    marts = write_marts(Layers.read(spark, data_dir), create_scratch_dir(spark))
    with new_output(spark, output_dir) as output_path:
        return write_kpi_report(marts, output_path)["headline_kpis"]


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five lead mart rows with the lowest IDs."""
    return leads.preview_rows(Layers.read(spark, data_dir).mart)


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversion funnel from leads to contracts to active contracts."""
    return leads.conversion_funnel(Layers.read(spark, data_dir).mart)


def rate_without_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare conversion rates with and without pending contracts."""
    return leads.rate_without_pending(Layers.read(spark, data_dir).mart)


def time_to_sign_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days from first touch and last touch to signing, by channel."""
    return leads.time_to_sign_by_channel(Layers.read(spark, data_dir).mart)


def multi_touch_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all touchpoints for contracts with more than one touchpoint."""
    return leads.multi_touch_conversions(
        Layers.read(spark, data_dir).stored_touchpoints
    )


def follow_up_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent unconverted leads."""
    return leads.follow_up_leads(Layers.read(spark, data_dir).mart)


def follow_up_mailing_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per email address with an open journey that can still convert."""
    layers = Layers.read(spark, data_dir)
    mart = layers.stored_mart
    customer_mart = customer_lifecycle(
        mart, with_attributed_vertical(layers.contracts, mart)
    )
    return journeys.follow_up_mailing_list(
        customer_journeys(mart, layers.window_days), customer_mart
    )


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first- and last-touch conversion rates per channel, with assists and a 95% confidence interval."""
    return channels.channel_performance(Layers.read(spark, data_dir).mart)


def channel_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contract counts by status and active premium per lead for each channel."""
    return channels.channel_scorecard(Layers.read(spark, data_dir).mart)


def outcomes_per_100_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome breakdown per 100 leads for each known channel."""
    return channels.outcomes_per_100_leads(channel_scorecard(spark, data_dir))


def vertical_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion, retention and premium metrics per vertical."""
    return channels.vertical_scorecard(Layers.read(spark, data_dir).mart)


def lead_month_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first- and last-touch conversion rates per monthly lead cohort."""
    return channels.lead_month_cohorts(Layers.read(spark, data_dir).monthly)


def busiest_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cohorts by lead count."""
    return channels.busiest_cohorts(Layers.read(spark, data_dir).monthly)


def longest_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five journeys by touchpoint count. Rank first so that paths are built only for those five."""
    layers = Layers.read(spark, data_dir)
    mart = layers.stored_mart
    touchpoints = filter_touchpoints_by_journey(
        journeys.rank_by_length(layers.journeys), mart
    )
    return journeys.longest_journeys(
        customer_journeys(touchpoints, layers.window_days, data_cutoff(mart))
    )


def conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversion count and median days to convert for each channel path."""
    return journeys.conversion_paths(
        customer_journeys(Layers.read(spark, data_dir).stored_touchpoints)
    )


def conversion_by_touch_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer conversion rate by lead count."""
    return customers.conversion_by_touch_count(Layers.read(spark, data_dir).customers)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight customers by active premium."""
    return customers.top_customers(Layers.read(spark, data_dir).customers)


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the customer base in one row, including the top customers' share of active premium."""
    customer_values = Layers.read(spark, data_dir).customers.select(
        *customers.VALUE_COLUMNS
    )
    return customers.customer_summary(materialize(customer_values))


def return_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize when and through which channel customers return after their first contract."""
    return customers.return_behaviour(Layers.read(spark, data_dir).customers)


def lifecycle_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by acquisition channel, first conversion, kind of return and later conversion."""
    return customers.lifecycle_segments(Layers.read(spark, data_dir).customers)


def lifecycle_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer transitions between lifecycle stages as weighted edges."""
    return customers.lifecycle_flow(materialize(lifecycle_segments(spark, data_dir)))


def lifecycle_flow_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lifecycle flow nodes with their stage and size."""
    return customers.lifecycle_flow_nodes(
        customers.lifecycle_flow_edges(lifecycle_segments(spark, data_dir))
    )
