select
    c.*,
    case
        when c.lead_id is null then 'lead_id missing'
        when l.lead_id is null then 'lead_id not in leads'
        else 'matched'
    end as link,
    l.vertical
from distinct_contracts c
left join merge_lead_copies l on l.lead_id = c.lead_id
