with signings as (
    select *, row_number() over (order by signed_date, conversion_id) as place from lead_attribution where is_last_touch
)
select
    email,
    vertical,
    a.conversion_id,
    b.conversion_id as next_conversion_id,
    (b.signed_date - a.signed_date)::bigint as days_apart
from signings a
join signings b using (email, vertical)
where a.place < b.place and days_apart <= 40
