select * exclude (is_current, _loaded_at) from cleaned_contract_rows where is_current
