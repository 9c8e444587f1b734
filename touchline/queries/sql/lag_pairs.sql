-- Each contract of known vertical with every lead of its person and vertical, before or after the signing.
select
    c.conversion_id,
    c.signed_date,
    c.lead_id as linked_lead_id,
    l.lead_id,
    l.lead_date,
    (c.signed_date - l.lead_date)::bigint as lag,
    c.lead_id = l.lead_id as is_linked
from link_contracts c
join merge_lead_copies l using (email, vertical)
where vertical <> 'unknown'
