select
    lead_id,
    email,
    vertical,
    lead_date,
    if(email is null, null, lead_date - lag(lead_date) over person)::bigint as pause
from lead_attribution
where conversion_id is null
window person as (partition by email, vertical order by lead_date, lead_id)
