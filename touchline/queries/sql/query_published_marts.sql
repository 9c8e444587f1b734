select
    region,
    vertical,
    count(*) as leads,
    count(*) filter (is_last_touch) as conversions,
    coalesce(sum(premium) filter (is_last_touch and contract_status = 'active'), 0) as active_premium,
    count(distinct email) filter (
        email in (select customer_email from customer_lifecycle where returned_after_contract)
    ) as returning_customers
from lead_attribution
group by region, vertical
