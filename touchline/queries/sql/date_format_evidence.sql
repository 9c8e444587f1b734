select shape, reading, count(distinct text) as distinct_values from date_cells group by all
