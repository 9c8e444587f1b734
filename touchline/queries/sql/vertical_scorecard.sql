with flagged as (
    select *, is_last_touch and contract_status = 'active' as is_active from lead_attribution
)
select
    vertical,
    count(*) as leads,
    count(*) filter (is_last_touch) as conversions,
    round(1000 * conversions / leads) / 10 as conversion_rate_pct,
    round(coalesce(sum(premium) filter (is_active), 0)::double / leads) as active_premium_per_lead,
    round(1000 * count(*) filter (is_active) / nullif(conversions, 0)) / 10 as still_active_pct,
    round((sum(premium) filter (is_active))::double / count(premium) filter (is_active)) as avg_active_premium
from flagged
group by vertical
