with cancellations as (
    select * from contract_history
    where status = 'cancelled'
    qualify valid_from = min(valid_from) over (partition by conversion_id)
)
select
    m.source as channel,
    count(*) as contracts,
    count(x.conversion_id) as cancelled,
    count(*) filter (exists (
        select 1 from contract_history later
        where later.conversion_id = x.conversion_id and later.valid_from > x.valid_from and later.status = 'active'
    )) as reinstated,
    count(earlier.conversion_id) as observed,
    median((x.valid_from::date - x.signed_date)::double) filter (earlier.conversion_id is not null)
        as median_days_to_cancel,
    coalesce(sum(earlier.premium), 0) as lost_premium
from (select distinct conversion_id from contract_history) c
left join (select * from lead_attribution where is_last_touch) m on m.conversion_id = c.conversion_id
left join cancellations x on x.conversion_id = c.conversion_id
left join contract_history earlier on earlier.conversion_id = x.conversion_id and earlier.valid_to = x.valid_from
group by m.source
