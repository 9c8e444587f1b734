with wanted as (
    select 'rows' as basis, count(*)::decimal(38, 2) as expected from lead_attribution
    union all select 'contracts', count(distinct conversion_id) from lead_attribution
    union all select 'staged', count(*) from stage_conversions
    union all
    select 'premium', coalesce(sum(premium), 0) from lead_attribution where is_last_touch and contract_status = 'active'
), found as (
    select 'journey_touchpoints' as measure, 'rows' as basis, sum(touchpoints)::decimal(38, 2) as total
    from customer_journeys
    union all select 'converted_journeys', 'contracts', count(conversion_id) from customer_journeys
    union all select 'customer_leads', 'rows', sum(leads)::bigint from customer_lifecycle
    union all select 'customer_conversions', 'staged', sum(conversions)::bigint from customer_lifecycle
    union all select 'monthly_leads', 'rows', sum(leads)::bigint from monthly_cohort_kpis
    union all select 'monthly_conversions', 'contracts', sum(conversions)::bigint from monthly_cohort_kpis
    union all select 'monthly_active_premium', 'premium', sum(active_premium) from monthly_cohort_kpis
    union all
    select 'monthly_first_touch_conversions', 'contracts', sum(first_touch_conversions)::bigint from monthly_cohort_kpis
    union all
    select 'monthly_first_touch_active_premium', 'premium', sum(first_touch_active_premium) from monthly_cohort_kpis
)
select measure, expected, coalesce(total, 0) as actual, expected = actual as is_equal
from found
join wanted using (basis)
