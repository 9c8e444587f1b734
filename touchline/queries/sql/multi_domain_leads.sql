select
    lead_id,
    email,
    vertical,
    lead_date,
    regexp_extract(email, '^[^@]*') as local_name,
    count(distinct email) over (partition by local_name) as domains
from merge_lead_copies
where email like '%@%'
qualify domains > 1
