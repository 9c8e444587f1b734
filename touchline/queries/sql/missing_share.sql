select * exclude (distinct_values) from column_overview
