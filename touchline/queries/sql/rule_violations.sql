select rule_id, column_name, bad_value, sum(row_count)::bigint as row_count from offending_values group by all
