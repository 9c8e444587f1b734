with exports as (
    select _loaded_at as exported_at, lag(_loaded_at) over (order by _loaded_at) as previous
    from (select distinct _loaded_at from conversion_exports)
), debuts as (
    select conversion_id, min(_loaded_at) as debut from exported_contracts group by conversion_id
)
select
    exported_at,
    d.conversion_id,
    case
        when exported_at = debut then 'new'
        when was.conversion_id is null and now.conversion_id is not null then 'returned'
        when was.conversion_id is not null and now.conversion_id is null then 'missing'
        when was.status is distinct from now.status or was.premium is distinct from now.premium then 'changed'
    end as change_kind,
    was.status as old_status,
    now.status as new_status,
    was.premium as old_premium,
    now.premium as new_premium
from exports
join debuts d on debut <= exported_at
left join exported_contracts was on was.conversion_id = d.conversion_id and was._loaded_at = previous
left join exported_contracts now on now.conversion_id = d.conversion_id and now._loaded_at = exported_at
where change_kind is not null
