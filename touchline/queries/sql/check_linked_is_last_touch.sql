select
    conversion_id,
    (select c.lead_id from distinct_contracts c where c.conversion_id = m.conversion_id) as linked_lead_id,
    lead_id as last_touch_lead_id
from lead_attribution m
anti join distinct_contracts using (conversion_id, lead_id)
where is_last_touch
