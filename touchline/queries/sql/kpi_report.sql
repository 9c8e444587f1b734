with parts as (
    select
        (select count(*) from customer_journeys where is_complete) as complete_journeys,
        (select count(*) from customer_journeys where is_converted) as converted_journeys,
        (select contracts from lead_report) as conversions,
        (select active_contracts from lead_report) as active_conversions,
        (select coalesce(sum(leads), 0)::bigint from monthly_cohort_kpis) as leads,
        (select coalesce(sum(active_premium), 0) from monthly_cohort_kpis) as active_premium,
        (select count(*) from customer_lifecycle c where c.conversions > 0) as converted_customers,
        (select count(*) from customer_lifecycle where returned_after_contract) as returning_customers
)
select
    complete_journeys,
    converted_journeys,
    100 * converted_journeys / nullif(complete_journeys, 0) as journey_conversion_pct,
    conversions,
    active_conversions,
    100 * active_conversions / nullif(conversions, 0) as still_active_pct,
    leads,
    active_premium,
    active_premium::double / nullif(leads, 0) as active_premium_per_lead,
    converted_customers,
    returning_customers,
    100 * returning_customers / nullif(converted_customers, 0) as came_back_pct
from parts
