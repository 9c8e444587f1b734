with openings as (
    select
        *,
        email is null or coalesce(lead_date - lag(lead_date) over person > 40, true) as opens
    from lead_attribution
    where not is_converted
    window person as (partition by email, vertical order by lead_date, lead_id)
), members as (
    select
        * exclude (opens),
        last_value(if(opens, lead_id, null) ignore nulls)
            over (partition by email, vertical order by lead_date, lead_id) as journey_id
    from openings
    union all
    select *, first_value(lead_id) over (partition by conversion_id order by lead_date, lead_id)
    from lead_attribution
    where is_converted
)
select
    lead_id, conversion_id, email, vertical, source, lead_date, journey_id,
    row_number() over journey as touch_no,
    (lead_date - lag(lead_date) over journey)::bigint as days_since_previous
from members
window journey as (partition by journey_id, conversion_id order by lead_date, lead_id)
