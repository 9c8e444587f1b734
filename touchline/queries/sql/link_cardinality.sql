select contracts_per_lead, count(*) as lead_ids
from (select count(*) as contracts_per_lead from distinct_contracts where lead_id is not null group by lead_id)
group by contracts_per_lead
