select
    count(*) as leads,
    count(conversion_id) as converted_leads,
    leads - converted_leads as not_converted,
    count(distinct conversion_id) as contracts,
    count(distinct conversion_id) filter (contract_status = 'active') as active_contracts,
    round(1000 * contracts / nullif(leads, 0)) / 10 as conversion_rate_pct
from lead_attribution
