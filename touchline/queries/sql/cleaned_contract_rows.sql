-- The rows of the current contract table and of the earlier exports, cleaned but with their repeats.
with delivered as (
    select true as is_current, * from raw_conversions union all select false, * from conversion_exports
)
select
    nullif(trim(conversion_id, ' ' || chr(160)), '')::bigint as conversion_id,
    nullif(trim(lead_id, ' ' || chr(160)), '')::bigint as lead_id,
    lower(nullif(trim(email, ' ' || chr(160)), '')) as email,
    p.amount as premium,
    d.staged as signed_date,
    regexp_replace(lower(trim(r.status, ' ' || chr(160))), '^aktiv$', 'active') as status,
    is_current,
    _loaded_at
from delivered r
left join date_texts d on d.verbatim = r.signed_date
left join premium_texts p on p.verbatim = r.premium
