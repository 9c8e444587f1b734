select
    email,
    count(*) as conversions,
    count(*) filter (status = 'active') as active_contracts,
    sum(if(status = 'active', premium, null)) as active_premium,
    min(signed_date) as first_contract_date,
    list(vertical order by signed_date, conversion_id)[1] as first_contract_vertical
from link_contracts
where email is not null
group by email
