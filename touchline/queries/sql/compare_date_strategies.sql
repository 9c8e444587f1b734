with trials as (
    select column_name, unnest(['by_shape', 'fixed', 'guess']) as strategy
    from (select unnest(['created_at', 'signed_date']) as column_name)
), results as (
    select
        *,
        case strategy
            when 'by_shape' then staged
            when 'fixed' then if(shape = '99/99/9999', month_first, null)
            else coalesce(month_first, day_first)
        end as day
    from trials
    left join date_cells using (column_name)
)
select
    column_name,
    strategy,
    count(day) as parsed,
    count(text) - count(day) as failed,
    count(*) filter (day is distinct from staged) as differing,
    min(day) as earliest,
    max(day) as latest
from results
group by column_name, strategy
