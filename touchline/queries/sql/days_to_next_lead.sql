select conversion_id, first(lead_id order by lead_date, lead_id) as next_lead_id, min(-lag) as days_to_next_lead
from lag_pairs
where lag < 0
group by conversion_id
