select
    column_name,
    text as date_text,
    staged as by_shape_date,
    coalesce(month_first, day_first) as guessed_date,
    datediff('day', staged, guessed_date) as days_off,
    count(*) as row_count
from date_cells
where staged is distinct from coalesce(month_first, day_first)
group by all
