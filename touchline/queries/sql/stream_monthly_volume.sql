select
    date_trunc('month', staged)::date as lead_month,
    coalesce(nullif(trim(source, ' ' || chr(160)), ''), 'unknown') as source,
    count(*) as lead_rows,
    count(*) filter (_loaded_at::date - staged > 1) as late_rows,
    max(_loaded_at::date - staged)::bigint as max_delay_days
from raw_leads
join date_texts on verbatim = created_at
where staged is not null
group by 1, 2
