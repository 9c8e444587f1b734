select
    email,
    vertical,
    a.conversion_id,
    a.signed_date,
    a.status,
    a.premium,
    b.conversion_id as next_conversion_id,
    b.signed_date as next_signed_date,
    b.status as next_status,
    b.premium as next_premium
from link_contracts a
join link_contracts b using (email, vertical)
where vertical <> 'unknown' and a.conversion_id <> b.conversion_id and b.signed_date - a.signed_date between 0 and 40
