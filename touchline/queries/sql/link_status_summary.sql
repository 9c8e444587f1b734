select
    link,
    count(*) as row_count,
    count(c.lead_id) as lead_ids,
    min(c.lead_id) as smallest_id,
    max(c.lead_id) as largest_id,
    if(link = 'matched', count(*) filter (c.email = l.email), null) as same_email,
    if(link = 'matched', count(*) filter (c.vertical <> 'unknown'), null) as known_vertical
from link_contracts c
left join merge_lead_copies l on l.lead_id = c.lead_id
group by link
union all
select 'leads', count(*), count(lead_id), min(lead_id), max(lead_id), null, null from merge_lead_copies
