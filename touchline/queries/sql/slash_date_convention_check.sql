with readings as (
    select verbatim, 'month-first' as slash_dates_read, staged as day from date_texts
    union all
    select verbatim, 'day-first', if(shape = '99/99/9999', day_first, staged) from date_texts
), enquiries as (
    select id, slash_dates_read, day
    from (select distinct nullif(trim(lead_id, ' ' || chr(160)), '')::bigint as id, created_at from raw_leads)
    join readings on verbatim is not distinct from created_at
), signings as (
    select id, slash_dates_read, day
    from (select distinct nullif(trim(lead_id, ' ' || chr(160)), '')::bigint as id, signed_date from raw_conversions)
    join readings on verbatim is not distinct from signed_date
)
select
    slash_dates_read,
    count(*) as contracts,
    count(*) - count(s.day - e.day) as not_a_valid_date,
    count(*) filter (s.day < e.day) as signed_before_lead,
    min(s.day - e.day)::bigint as min_days_to_sign,
    max(s.day - e.day)::bigint as max_days_to_sign
from enquiries e
join signings s using (id, slash_dates_read)
group by slash_dates_read
