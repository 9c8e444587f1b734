select
    date_trunc('month', staged)::date as event_month,
    if(column_name = 'created_at', 'lead created', 'contract signed') as event,
    count(*) as event_count
from date_cells
where staged is not null
group by all
