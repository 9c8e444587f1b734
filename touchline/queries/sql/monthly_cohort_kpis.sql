select
    vertical,
    source,
    lead_month,
    count(*) as leads,
    sum(is_last_touch::int)::bigint as conversions,
    conversions / leads as conversion_rate,
    coalesce(sum(if(is_last_touch and contract_status = 'active', premium, null)), 0) as active_premium,
    sum(is_first_touch::int)::bigint as first_touch_conversions,
    first_touch_conversions / leads as first_touch_conversion_rate,
    coalesce(sum(if(is_first_touch and contract_status = 'active', premium, null)), 0) as first_touch_active_premium,
    (select max(signed_date) from lead_attribution) - last_day(lead_month) >= 40 as is_complete
from lead_attribution
group by vertical, source, lead_month
