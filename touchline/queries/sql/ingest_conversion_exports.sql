select
    delivery_id,
    fields[1] as conversion_id,
    fields[2] as lead_id,
    fields[3] as email,
    fields[4] as premium,
    fields[5] as signed_date,
    fields[6] as status
from accepted_records
where export_name = 'conversions'
