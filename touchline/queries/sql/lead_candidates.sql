select
    lead_id,
    count(conversion_id) as candidates,
    count(*) filter (is_named) as naming_contracts,
    arg_min(conversion_id, precedence) as winner_id
from merge_lead_copies
left join qualifying_pairs using (lead_id)
group by lead_id
