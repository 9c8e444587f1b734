select n_leads, count(*) as people
from (select count(*) as n_leads from merge_lead_copies where email is not null group by email)
group by n_leads
