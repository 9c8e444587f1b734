with enquirers as (
    select email, count(*) as leads, list(source order by lead_date, lead_id)[1] as acquisition_source
    from lead_attribution
    group by email
), signers as (
    select
        email,
        count(*) as conversions,
        bool_or(status = 'active') as is_active,
        sum(premium) filter (status = 'active') as premium,
        min(signed_date) as first_contract_date,
        list(coalesce(vertical, 'unknown') order by signed_date, conversion_id)[1] as first_vertical
    from link_contracts
    group by email
), comebacks as (
    select email, min({'day': lead_date, 'id': lead_id, 'source': source, 'vertical': vertical}) as back
    from lead_attribution
    join signers using (email)
    where lead_date > first_contract_date
    group by email
)
select
    email as customer_email,
    coalesce(leads, 0) as leads,
    coalesce(conversions, 0) as conversions,
    if(is_active, premium, 0)::decimal(38, 2) as total_active_premium,
    coalesce(is_active, false) as has_active_contract,
    acquisition_source,
    first_contract_date,
    back is not null as returned_after_contract,
    (back.day - first_contract_date)::bigint as days_to_return,
    back.source as return_source,
    case
        when back is null then null
        when 'unknown' in (back.vertical, first_vertical) then 'unknown'
        else if(back.vertical = first_vertical, 'same', 'new')
    end as return_vertical
from (select email from enquirers union select email from signers)
left join enquirers using (email)
left join signers using (email)
left join comebacks using (email)
where email is not null
