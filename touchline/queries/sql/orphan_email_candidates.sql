select
    c.conversion_id,
    c.status,
    count(*) filter (c.signed_date - m.lead_date between 0 and 40) as leads_in_window,
    count(m.conversion_id) filter (c.signed_date - m.lead_date between 0 and 40)
        as already_touchpoints_of_another_contract
from link_contracts c
left join lead_attribution m using (email)
where link <> 'matched'
group by all
