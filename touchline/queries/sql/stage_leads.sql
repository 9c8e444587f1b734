select
    nullif(trim(lead_id, ' ' || chr(160)), '')::bigint as lead_id,
    lower(nullif(trim(email, ' ' || chr(160)), '')) as email,
    nullif(trim(vertical, ' ' || chr(160)), '') as vertical,
    nullif(trim(source, ' ' || chr(160)), '') as source,
    d.staged as created_at,
    nullif(trim(region, ' ' || chr(160)), '') as region
from raw_leads r
left join date_texts d on d.verbatim = r.created_at
