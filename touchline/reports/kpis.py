"""KPIs and count reconciliation across multiple marts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr

from touchline.functions.numbers import sum_amounts, percent, ratio, total
from touchline.operators.cohorts import has_status
from touchline.operators.reshape import (
    with_literal_columns,
    combine_aggregates,
    union_tables,
)

# Per-table SQL expressions for the number of leads and contracts each row represents.
_ROW_COUNT_EXPRESSIONS = {
    "raw_leads": {"leads": "1"},
    "raw_conversions": {"contracts": "1"},
    "stage_leads": {"leads": "1"},
    "stage_conversions": {"contracts": "1"},
    "lead_attribution": {"leads": "1", "contracts": "int(is_last_touch)"},
    "monthly_cohort_kpis": {"leads": "leads", "contracts": "conversions"},
    "customer_journeys": {"leads": "touchpoints", "contracts": "int(is_converted)"},
    "customer_lifecycle": {"leads": "leads", "contracts": "conversions"},
}


def headline_kpis(
    mart: DataFrame, monthly: DataFrame, journeys: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one row with the four headline KPIs and their numerators and denominators.

    The KPIs are journey conversion rate, contract retention rate, active premium per lead and customer return rate.
    """
    complete_journeys = count_if("is_complete")
    converted_journeys = count_if("is_converted")
    conversions = count_if("is_last_touch")
    active_conversions = count_if(has_status("active"))
    leads = total("leads")
    active_premium = sum_amounts("active_premium")
    converted_customers = count_if(col("conversions") > 0)
    returning_customers = count_if("returned_after_contract")
    return combine_aggregates(
        journeys.agg(
            complete_journeys.alias("complete_journeys"),
            converted_journeys.alias("converted_journeys"),
            percent(converted_journeys, complete_journeys, None).alias(
                "journey_conversion_pct"
            ),
        ),
        mart.agg(
            conversions.alias("conversions"),
            active_conversions.alias("active_conversions"),
            percent(active_conversions, conversions, None).alias("still_active_pct"),
        ),
        monthly.agg(
            leads.alias("leads"),
            active_premium.alias("active_premium"),
            ratio(active_premium, leads).alias("active_premium_per_lead"),
        ),
        customers.agg(
            converted_customers.alias("converted_customers"),
            returning_customers.alias("returning_customers"),
            percent(returning_customers, converted_customers, None).alias(
                "came_back_pct"
            ),
        ),
    )


def reconcile_layer_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, lead and contract counts per table to reconcile the raw, staging and mart layers."""
    totals = union_tables(
        with_literal_columns(
            tables[table_name].agg(
                count("*").alias("row_count"),
                *(
                    total(expr(count_expr)).alias(metric)
                    for metric, count_expr in count_exprs.items()
                ),
            ),
            dataset=table_name,
        )
        for table_name, count_exprs in _ROW_COUNT_EXPRESSIONS.items()
    )
    return totals.select("dataset", "row_count", "leads", "contracts")
