select
    lead_id,
    count(*) as candidates,
    count(*) filter (is_named) as naming_contracts,
    arg_min(conversion_id, precedence) as winner_id
from qualifying_pairs
group by lead_id
having candidates > 1
