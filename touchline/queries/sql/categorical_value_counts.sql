select dataset, column_name, coalesce(text, '(missing)') as category, count(*) as row_count
from raw_cells
semi join (select * from column_overview where distinct_values <= 20) using (dataset, column_name)
group by all
