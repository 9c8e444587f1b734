select
    lead_id,
    max(email) as email,
    min(created_at) as lead_date,
    if(len(list_distinct(list(vertical))) = 1, any_value(vertical), 'unknown') as vertical,
    if(len(list_distinct(list(source))) = 1, any_value(source), 'unknown') as source,
    if(len(list_distinct(list(region))) = 1, any_value(region), 'unknown') as region
from stage_leads
where lead_id is not null
group by lead_id
