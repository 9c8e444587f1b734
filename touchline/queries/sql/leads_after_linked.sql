select
    conversion_id,
    linked_lead_id,
    named.lead_date as linked_lead_date,
    signed_date,
    count(*) as later_leads,
    last(p.lead_id order by p.lead_date, p.lead_id) as latest_lead_id,
    max(p.lead_date) as latest_lead_date
from lag_pairs p
join merge_lead_copies named on named.lead_id = linked_lead_id
where lag >= 0 and p.lead_date > named.lead_date
group by all
