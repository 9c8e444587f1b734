select
    source as channel,
    count(*) filter (is_first_touch) as first_touches,
    round(avg(10 * days_to_sign) filter (is_first_touch)) / 10 as days_from_first_touch,
    count(*) filter (is_last_touch) as last_touches,
    round(avg(10 * days_to_sign) filter (is_last_touch)) / 10 as days_from_last_touch
from lead_attribution
where is_converted
group by source
