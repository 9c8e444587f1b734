-- Each lead with each contract that names it or that it qualifies for, in order of precedence.
with pairs as (
    select lead_id, conversion_id, signed_date, true as is_named from link_contracts where link = 'matched'
    union
    select l.lead_id, c.conversion_id, c.signed_date, c.lead_id = l.lead_id
    from merge_lead_copies l
    join link_contracts c on c.email = l.email and c.vertical = l.vertical
    where l.vertical <> 'unknown' and c.signed_date - l.lead_date between 0 and 40
)
select *, row_number() over (partition by lead_id order by is_named desc, signed_date, conversion_id) as precedence
from pairs
