select
    acquisition_source as channel,
    if(conversions = 0, 'no conversion', 'conversion') as first_conversion,
    case
        when return_vertical = 'unknown' then 'new journey, vertical unknown'
        when returned_after_contract then 'new journey, ' || return_vertical || ' vertical'
        when conversions > 0 then 'no new journey'
    end as after_first_conversion,
    [null, 'no later conversion', 'later conversion'][least(conversions, 2) + 1] as later_conversion,
    count(*) as customers
from customer_lifecycle
group by 1, 2, 3, 4
