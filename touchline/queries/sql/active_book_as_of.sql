with days as (
    select unnest(generate_series(min(_loaded_at)::date, max(_loaded_at)::date, interval 1 day))::date as as_of
    from conversion_exports
)
select
    as_of,
    count(conversion_id) as contracts,
    count(*) filter (status = 'active') as active,
    count(*) filter (status = 'pending') as pending,
    count(*) filter (status = 'cancelled') as cancelled,
    coalesce(sum(premium) filter (status = 'active'), 0) as active_premium
from days
left join contract_history on valid_from::date <= as_of and as_of < coalesce(valid_to::date, 'infinity')
group by as_of
