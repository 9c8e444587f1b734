select
    nullif(trim(lead_id, ' ' || chr(160)), '')::bigint as lead_id,
    count(*) as copies,
    min(_loaded_at) as first_loaded_at,
    max(_loaded_at) as last_loaded_at
from raw_leads
group by 1
