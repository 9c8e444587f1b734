select row_number() over (order by lead_date desc, lead_id) as place, lead_id, lead_date, vertical, source, email
from lead_attribution
where conversion_id is null
qualify place <= 10
