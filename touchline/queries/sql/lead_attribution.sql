with touches as (
    select l.*, p.conversion_id
    from merge_lead_copies l
    left join (select * from qualifying_pairs where is_named or precedence = 1) p using (lead_id)
), ends as (
    select
        conversion_id,
        coalesce(list(lead_id order by lead_date, lead_id) filter (lead_date is not null), list(lead_id)) as ids
    from touches
    where conversion_id is not null
    group by conversion_id
)
select
    t.lead_id,
    t.lead_date,
    date_trunc('month', t.lead_date)::date as lead_month,
    t.vertical,
    t.source,
    t.region,
    t.email,
    t.conversion_id is not null as is_converted,
    t.conversion_id,
    t.lead_id is not distinct from e.ids[1] as is_first_touch,
    t.lead_id is not distinct from e.ids[-1] as is_last_touch,
    c.signed_date,
    c.status as contract_status,
    c.premium,
    (c.signed_date - t.lead_date)::bigint as days_to_sign
from touches t
left join ends e on e.conversion_id = t.conversion_id
left join distinct_contracts c on c.conversion_id = t.conversion_id
