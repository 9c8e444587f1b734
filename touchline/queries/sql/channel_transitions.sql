with walks as (
    select [' start'] || list(source order by touch_no) || [if(is_converted, ' conversion', ' loss')] as states
    from customer_journeys j
    join journey_touchpoints t on t.journey_id = j.journey_id and t.conversion_id is not distinct from j.conversion_id
    where is_complete
    group by j.journey_id, j.conversion_id, is_converted
)
select origin, target, count(*) as steps
from (select unnest(states[:-2]) as origin, unnest(states[2:]) as target from walks)
group by all
