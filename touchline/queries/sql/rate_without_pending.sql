select
    count(*) as leads,
    count(distinct conversion_id) as conversions,
    round(1000 * conversions / nullif(leads, 0)) / 10 as conversion_rate_pct,
    count(distinct if(contract_status in ('active', 'cancelled'), conversion_id, null)) as conversions_without_pending,
    round(1000 * conversions_without_pending / nullif(leads, 0)) / 10 as conversion_rate_without_pending_pct
from lead_attribution
