select
    v.conversion_id,
    v.valid_from as cancelled_at,
    p.status as previous_status,
    p.premium as previous_premium,
    (
        select min(n.valid_from) from contract_history n
        where n.conversion_id = v.conversion_id and n.valid_from > v.valid_from and n.status is distinct from 'cancelled'
    ) as ended_at,
    exists (
        select 1 from stage_conversions s where s.conversion_id = v.conversion_id and s.status = 'cancelled'
    ) as still_cancelled,
    (select count(*) from stage_leads l where l.lead_id = v.lead_id) as lead_copies,
    m.source as channel
from contract_history v
left join contract_history p on p.conversion_id = v.conversion_id and p.valid_to = v.valid_from
left join lead_attribution m on m.conversion_id = v.conversion_id and m.is_last_touch
where v.status = 'cancelled' and p.status is distinct from 'cancelled'
