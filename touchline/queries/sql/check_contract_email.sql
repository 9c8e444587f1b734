select conversion_id, email, lead_id, lead_email
from stage_conversions
join (select lead_id, email as lead_email from stage_leads) using (lead_id)
where email <> lead_email
