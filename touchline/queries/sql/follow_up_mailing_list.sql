select
    customer_email,
    count(*) over person as open_journeys,
    (sum(touchpoints) over person)::bigint as open_leads,
    last_touch_date,
    vertical,
    last_touch_source,
    leads,
    has_active_contract
from customer_journeys
join customer_lifecycle using (customer_email)
where not is_complete
window person as (partition by customer_email)
qualify row_number() over (partition by customer_email order by last_touch_date desc, journey_id desc) = 1
