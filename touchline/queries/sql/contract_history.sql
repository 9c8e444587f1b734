with versions as (
    select * from exported_contracts
    window contract as (partition by conversion_id order by _loaded_at)
    qualify row_number() over contract = 1
        or status is distinct from lag(status) over contract
        or premium is distinct from lag(premium) over contract
)
select
    * exclude (_loaded_at),
    _loaded_at as valid_from,
    lead(_loaded_at) over (partition by conversion_id order by _loaded_at) as valid_to
from versions
