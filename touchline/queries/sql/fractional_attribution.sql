with touches as (
    select
        source,
        touch_no,
        count(*) over (partition by conversion_id) as n,
        if(status = 'active', premium, null)::double as premium
    from journey_touchpoints
    join distinct_contracts using (conversion_id)
), credits as (
    select
        source,
        premium,
        unnest(['first', 'last', 'linear', 'position']) as model,
        unnest([
            (touch_no = 1)::double,
            (touch_no = n)::double,
            1 / n,
            case when n < 3 then 1 / n when touch_no in (1, n) then 0.4 else 0.2 / (n - 2) end
        ]) as credit
    from touches
)
select model, source as channel, sum(credit) as conversions, coalesce(sum(credit * premium), 0) as active_premium
from credits
group by all
