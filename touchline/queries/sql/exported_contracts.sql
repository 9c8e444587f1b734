-- One row per export and contract.
select * exclude (is_current) from cleaned_contract_rows
where not is_current and conversion_id is not null
qualify row_number() over (
    partition by _loaded_at, conversion_id order by signed_date, lead_id, email, premium, status
) = 1
