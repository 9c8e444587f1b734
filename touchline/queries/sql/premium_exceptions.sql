select
    nullif(trim(conversion_id, ' ' || chr(160)), '')::bigint as conversion_id,
    nullif(trim(lead_id, ' ' || chr(160)), '')::bigint as lead_id,
    regexp_replace(lower(trim(status, ' ' || chr(160))), '^aktiv$', 'active') as status,
    amount as premium,
    r.premium as raw_premium,
    case when text is null then 'missing' when amount is null then 'unreadable' else 'negative' end as problem
from raw_conversions r
left join premium_texts on verbatim = r.premium
where amount is null or amount < 0
