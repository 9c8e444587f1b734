select conversion_id, lead_id, lead_date, source, is_first_touch, is_last_touch, premium
from lead_attribution
qualify count(conversion_id) over (partition by conversion_id) > 1
