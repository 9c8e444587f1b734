with contract_loads as (
    select conversion_id, min(_loaded_at) as loaded_at from cleaned_contract_rows where is_current group by all
)
select c.*, if(link = 'matched', greatest(loaded_at, first_loaded_at), null) as linked_at
from link_contracts c
join contract_loads using (conversion_id)
left join lead_loads using (lead_id)
