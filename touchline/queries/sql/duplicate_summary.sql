with tallies as (
    select 'raw_leads' as dataset, lead_id as id, copies
    from (select *, count(*) as copies from stage_leads group by all)
    union all
    select 'raw_conversions', conversion_id, copies
    from (select *, count(*) as copies from cleaned_conversions group by all)
    union all
    select unnest(['raw_leads', 'raw_conversions']), null, 0
)
select
    dataset,
    sum(copies)::bigint as row_count,
    sum(greatest(copies - 1, 0))::bigint as surplus_rows,
    sum(if(copies > 1, copies, 0))::bigint as rows_involved,
    count(distinct id) filter (rows_of_id > 1) as repeated_keys
from (select *, sum(copies) over (partition by dataset, id) as rows_of_id from tallies)
group by dataset
