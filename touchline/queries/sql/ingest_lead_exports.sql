select
    delivery_id,
    fields[1] as lead_id,
    fields[2] as email,
    fields[3] as vertical,
    fields[4] as source,
    fields[5] as created_at,
    fields[6] as region
from accepted_records
where export_name = 'leads'
